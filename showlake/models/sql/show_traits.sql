SELECT show_id, count(*) AS episode_count,
    avg(runtime) FILTER (runtime BETWEEN 1 AND 600) AS avg_runtime,
    avg(rating.average) FILTER (rating.average BETWEEN 0 AND 10) AS avg_rating
FROM {{latest_episodes}}
WHERE show_id IS NOT NULL
GROUP BY show_id
HAVING avg_runtime IS NOT NULL AND avg_rating IS NOT NULL
