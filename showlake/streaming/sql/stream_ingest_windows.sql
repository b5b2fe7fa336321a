WITH feeds AS (
    SELECT 'shows' AS entity, ingest_time, ingest_file_name, false AS keyless FROM raw_shows
    UNION ALL SELECT 'episodes', ingest_time, ingest_file_name, show_id IS NULL FROM raw_episodes
    UNION ALL SELECT 'cast', ingest_time, ingest_file_name, show_id IS NULL FROM raw_cast
)
SELECT entity, time_bucket(INTERVAL 6 HOURS, ingest_time, 'UTC') AS window_start, count(*) AS row_count,
    count(DISTINCT ingest_file_name) AS file_count, count(*) FILTER (keyless) AS keyless_rows
FROM feeds
GROUP BY ALL
