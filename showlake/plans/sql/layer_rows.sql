-- Every row of the eleven tables as JSON, with the raw tables as bronze. An empty table has one null row.
SELECT 'bronze' AS layer, 'bronze_shows' AS table_name, unnest(coalesce(list(to_json(t)), [NULL])) AS content
FROM raw_shows t
UNION ALL SELECT 'bronze', 'bronze_episodes', unnest(coalesce(list(to_json(t)), [NULL]))
FROM raw_episodes t
UNION ALL SELECT 'bronze', 'bronze_cast', unnest(coalesce(list(to_json(t)), [NULL]))
FROM raw_cast t
UNION ALL SELECT 'silver', 'silver_shows', unnest(coalesce(list(to_json(t)), [NULL]))
FROM {{silver_shows}} t
UNION ALL SELECT 'silver', 'silver_episodes', unnest(coalesce(list(to_json(t)), [NULL]))
FROM {{silver_episodes}} t
UNION ALL SELECT 'silver', 'silver_cast', unnest(coalesce(list(to_json(t)), [NULL]))
FROM {{silver_cast}} t
UNION ALL SELECT 'silver', 'fact_show_data', unnest(coalesce(list(to_json(t)), [NULL]))
FROM {{fact_show_data}} t
UNION ALL SELECT 'gold', 'episodes_per_season', unnest(coalesce(list(to_json(t)), [NULL]))
FROM {{episodes_per_season}} t
UNION ALL SELECT 'gold', 'avg_runtime_per_show', unnest(coalesce(list(to_json(t)), [NULL]))
FROM {{avg_runtime_per_show}} t
UNION ALL SELECT 'gold', 'top_cast_members', unnest(coalesce(list(to_json(t)), [NULL]))
FROM {{top_cast_members}} t
UNION ALL SELECT 'gold', 'most_common_genres', unnest(coalesce(list(to_json(t)), [NULL]))
FROM {{most_common_genres}} t
