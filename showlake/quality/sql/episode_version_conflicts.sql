WITH cells AS (
    SELECT DISTINCT id AS episode_id, ingest_time,
        unnest(['show_id', 'name', 'season', 'number', 'airdate', 'runtime', 'type', 'rating']) AS field_name,
        unnest([show_id::VARCHAR, name, season::VARCHAR, number::VARCHAR, airdate, runtime::VARCHAR, type,
            (rating.average + 0)::VARCHAR]) AS value
    FROM raw_episodes
), compared AS (
    SELECT *, row_number() OVER timeline > 1 AND value IS DISTINCT FROM lag(value) OVER timeline AS changed
    FROM cells
    WINDOW timeline AS (PARTITION BY episode_id, field_name ORDER BY ingest_time)
)
SELECT episode_id, field_name, count(DISTINCT [value]) AS value_count, count(*) FILTER (changed) AS change_count,
    max(ingest_time) FILTER (changed) AS last_change_at
FROM compared
GROUP BY episode_id, field_name
HAVING value_count > 1
