WITH chosen AS (
    SELECT show_id, file_path
    FROM {{landed_files}}
    WHERE entity = 'episodes' AND readable AND show_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY show_id ORDER BY landed_at DESC, file_path DESC) = 1
), landed AS (
    SELECT * FROM {{landed_episodes}}
    WHERE id IS NOT NULL AND ingest_file_name IN (SELECT file_path FROM chosen)
    QUALIFY row_number() OVER (PARTITION BY show_id, id ORDER BY ingest_time DESC) = 1
)
SELECT coalesce(n.show_id, o.show_id) AS show_id, coalesce(n.id, o.id) AS episode_id,
    if(n.id IS NULL, o.season, n.season) AS season, if(n.id IS NULL, o.runtime, n.runtime) AS runtime,
    CASE
        WHEN o.id IS NULL THEN 'added'
        WHEN n.id IS NOT NULL THEN 'replaced'
        WHEN o.show_id IN (SELECT show_id FROM chosen) THEN 'removed'
        ELSE 'untouched'
    END AS action
FROM {{latest_episodes}} o
FULL JOIN landed n ON n.show_id = o.show_id AND n.id = o.id
