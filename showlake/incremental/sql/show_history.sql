WITH versions AS (
    SELECT DISTINCT id AS show_id, trim(name, ' ') AS show_name, status, network.id AS network_id, ingest_time
    FROM raw_shows
), starts AS (
    SELECT * FROM versions
    QUALIFY (show_name, status, network_id)
        IS DISTINCT FROM lag((show_name, status, network_id)) OVER (PARTITION BY show_id ORDER BY ingest_time)
)
SELECT show_id, row_number() OVER timeline::INTEGER AS version_no, show_name, status, network_id,
    ingest_time AS valid_from, lead(ingest_time) OVER timeline AS valid_to, valid_to IS NULL AS is_current
FROM starts
WINDOW timeline AS (PARTITION BY show_id ORDER BY ingest_time)
