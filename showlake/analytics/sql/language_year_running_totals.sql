WITH cells AS (
    SELECT coalesce(s.language, 'Unknown') AS language, airdate_year,
        count(*) AS episode_count, count(DISTINCT show_id) AS show_count
    FROM {{latest_episodes}} e
    LEFT JOIN {{latest_shows}} s ON s.id = e.show_id
    GROUP BY ALL
)
SELECT *, sum(episode_count) OVER (PARTITION BY language ORDER BY airdate_year)::BIGINT AS running_episodes,
    episode_count / sum(episode_count) OVER (PARTITION BY airdate_year) AS year_share
FROM cells
