SELECT show_id, season, count(*) AS episode_count,
    dense_rank() OVER (PARTITION BY show_id ORDER BY count(*) DESC)::INTEGER AS season_rank
FROM {{latest_episodes}}
GROUP BY show_id, season
