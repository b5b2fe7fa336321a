SELECT show_id, season, count(*) AS rated_episodes, avg(rating_average) AS avg_rating,
    lag(season) OVER so_far AS previous_season, lag(avg(rating_average)) OVER so_far AS previous_avg_rating,
    sum(sum(rating_average)) OVER so_far / sum(count(*)) OVER so_far AS running_avg_rating
FROM {{silver_episodes}}
WHERE show_id IS NOT NULL AND season IS NOT NULL AND rating_average BETWEEN 0 AND 10
GROUP BY show_id, season
WINDOW so_far AS (PARTITION BY show_id ORDER BY season)
