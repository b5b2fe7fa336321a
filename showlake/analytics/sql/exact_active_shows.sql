WITH periods AS (
    SELECT show_id, unnest(['month', 'year', 'all']) AS grain, unnest([airdate[:7], airdate[:4], 'all']) AS period
    FROM {{latest_episodes}}
    WHERE show_id IS NOT NULL AND airdate_date IS NOT NULL
)
SELECT grain, period, count(*) AS episode_count, count(DISTINCT show_id) AS show_count FROM periods GROUP BY ALL
