SELECT episode_id, show_id, rating_average,
    rank() OVER (ORDER BY rating_average DESC) AS overall_rank,
    dense_rank() OVER (ORDER BY rating_average DESC) AS overall_dense_rank,
    rank() OVER (PARTITION BY show_id ORDER BY rating_average DESC) AS show_rank
FROM {{silver_episodes}}
WHERE rating_average BETWEEN 0 AND 10
