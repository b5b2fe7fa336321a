SELECT genre, person_id, count(*) AS show_count,
    rank() OVER (PARTITION BY genre ORDER BY count(*) DESC)::INTEGER AS cast_rank
FROM {{distinct_credits}}
JOIN {{genres_per_show}} USING (show_id)
WHERE genre IS NOT NULL
GROUP BY genre, person_id
QUALIFY cast_rank <= 20
