SELECT show_id, show_name, season, episode_count, avg_runtime,
    rank() OVER (one_show ORDER BY episode_count DESC)::INTEGER AS season_rank,
    sum(episode_count) OVER (one_show ORDER BY season NULLS FIRST)::BIGINT AS running_total
FROM {{longest_runtime_shows}}
JOIN {{episodes_per_season}} USING (show_id)
WINDOW one_show AS (PARTITION BY show_id)
ORDER BY show_id, season NULLS FIRST
