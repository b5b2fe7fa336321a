WITH appearances AS (
    SELECT genre, coalesce(gender, 'Unknown') AS gender, coalesce(country, 'Unknown') AS country,
        person_id, show_id, voice
    FROM {{silver_cast}}
    JOIN {{genres_per_show}} USING (show_id)
    WHERE genre IS NOT NULL AND person_id IS NOT NULL
)
SELECT (3 - bit_count(grouping(genre, gender, country)))::INTEGER AS depth, genre, gender, country,
    count(DISTINCT person_id) AS person_count, count(DISTINCT show_id) AS show_count,
    count(DISTINCT person_id) FILTER (voice) AS voice_person_count
FROM appearances
GROUP BY ROLLUP (genre, gender, country)
HAVING count(*) > 0
