SELECT id AS show_id, ingest_time AS changed_at, lag(status) OVER timeline AS old_status, status AS new_status
FROM (SELECT DISTINCT id, ingest_time, status FROM raw_shows)
WINDOW timeline AS (PARTITION BY id ORDER BY ingest_time)
QUALIFY row_number() OVER timeline > 1 AND old_status IS DISTINCT FROM new_status
