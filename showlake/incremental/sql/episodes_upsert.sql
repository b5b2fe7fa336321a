WITH versions AS (
    SELECT * FROM raw_episodes
), stored AS (
    WITH raw_episodes AS (SELECT * FROM versions WHERE ingest_time < TIMESTAMPTZ '2025-06-01 00:00:00+00')
    SELECT * FROM {{silver_episodes}}
), merged AS {{silver_episodes}}
SELECT *,
    CASE
        WHEN episode_id NOT IN (SELECT id FROM versions WHERE ingest_time >= TIMESTAMPTZ '2025-06-01 00:00:00+00')
            THEN 'kept'
        WHEN episode_id NOT IN (SELECT episode_id FROM stored) THEN 'inserted'
        WHEN episode_id IN (SELECT episode_id FROM (FROM stored INTERSECT FROM merged)) THEN 'unchanged'
        ELSE 'updated'
    END AS action
FROM merged
