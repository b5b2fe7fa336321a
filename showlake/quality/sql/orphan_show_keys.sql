WITH keys(show_id, source) AS (
    SELECT id, 'shows' FROM raw_shows
    UNION ALL SELECT show_id, 'episodes' FROM raw_episodes
    UNION ALL SELECT show_id, 'cast' FROM raw_cast
)
SELECT show_id, count(*) FILTER (source = 'shows') AS show_rows,
    count(*) FILTER (source = 'episodes') AS episode_rows, count(*) FILTER (source = 'cast') AS cast_rows,
    CASE
        WHEN show_id IS NULL THEN 'no_key'
        WHEN show_rows = 0 THEN 'orphan'
        WHEN episode_rows + cast_rows = 0 THEN 'no_children'
        WHEN episode_rows = 0 THEN 'no_episodes'
        ELSE 'no_cast'
    END AS problem
FROM keys
GROUP BY show_id
HAVING count(DISTINCT source) < 3
