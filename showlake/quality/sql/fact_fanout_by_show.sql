WITH factors AS (
    SELECT show_id, count(*) AS episode_count,
        (SELECT count(*) FROM {{genres_per_show}} g WHERE g.show_id = e.show_id) AS genre_count,
        (SELECT count(*) FROM raw_cast c WHERE c.show_id = e.show_id) AS credit_count
    FROM {{latest_episodes}} e
    GROUP BY show_id
), fact AS (
    SELECT show_id, count(*) AS fact_rows FROM {{fact_show_data}} GROUP BY show_id
)
SELECT factors.*, episode_count * greatest(genre_count, 1) * greatest(credit_count, 1) AS joined_rows,
    fact_rows, fact_rows / sum(fact_rows) OVER () AS fact_share
FROM factors
JOIN fact ON fact.show_id IS NOT DISTINCT FROM factors.show_id
