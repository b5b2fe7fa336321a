WITH listed AS (
    SELECT DISTINCT id AS show_id, unnest(['episodes', 'cast']) AS entity, true AS is_listed
    FROM {{bronze_shows}}
    WHERE id IS NOT NULL
)
SELECT show_id, entity, count(file_path) AS file_count, count(*) FILTER (readable) AS readable_count,
    CASE
        WHEN count(is_listed) = 0 THEN 'stale'
        WHEN file_count = 0 THEN 'missing'
        WHEN readable_count = 0 THEN 'unreadable'
        ELSE 'complete'
    END AS state
FROM listed
FULL JOIN (FROM {{landed_files}} WHERE show_id IS NOT NULL) USING (show_id, entity)
GROUP BY show_id, entity
