SELECT 'episodes_per_season' AS table_name, count(*) AS row_count,
    count(*) FILTER (season_rank = 1) AS leader_rows, max(season_rank) AS last_rank
FROM {{episodes_per_season}}
UNION ALL
SELECT 'avg_runtime_per_show', count(*), count(*) FILTER (runtime_rank = 1), max(runtime_rank)
FROM {{avg_runtime_per_show}}
UNION ALL
SELECT 'top_cast_members', count(*), count(*) FILTER (cast_rank = 1), max(cast_rank)
FROM {{top_cast_members}}
UNION ALL
SELECT 'most_common_genres', count(*), count(*) FILTER (genre_rank = 1), max(genre_rank)
FROM {{most_common_genres}}
