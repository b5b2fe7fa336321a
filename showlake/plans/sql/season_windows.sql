SELECT show_id, season, episode_count,
    rank() OVER (one_show ORDER BY episode_count DESC)::INTEGER AS rank_by_episodes,
    sum(episode_count) OVER (one_show ORDER BY season NULLS FIRST)::BIGINT AS running_total_episodes,
    ((sum(episode_count * 200 + 1) OVER one_show) // (2 * count(*) OVER one_show))::DOUBLE / 100
        AS avg_episodes_per_season
FROM {{episodes_per_season}}
WINDOW one_show AS (PARTITION BY show_id)
ORDER BY show_id NULLS FIRST, season NULLS FIRST
