WITH numbers AS (
    SELECT show_id, season, number, count(*) AS uses,
        lag(number, 1, 0) OVER (PARTITION BY show_id, season ORDER BY number) AS previous
    FROM {{latest_episodes}}
    WHERE show_id IS NOT NULL AND season IS NOT NULL AND number >= 1
    GROUP BY show_id, season, number
)
SELECT show_id, season, previous + 1 AS first_number, number - 1 AS last_number, 'gap' AS problem,
    0::BIGINT AS episode_count
FROM numbers
WHERE number > previous + 1
UNION ALL
SELECT show_id, season, number, number, 'double', uses FROM numbers WHERE uses > 1
