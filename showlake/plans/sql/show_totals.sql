SELECT e.show_id, r.show_name, sum(e.episode_count)::BIGINT AS total_episodes, max(r.avg_runtime) AS avg_runtime
FROM {{episodes_per_season}} e
LEFT JOIN {{avg_runtime_per_show}} r USING (show_id)
GROUP BY ALL
ORDER BY total_episodes DESC
