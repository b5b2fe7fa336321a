SELECT genre, count(DISTINCT show_id) AS show_count, count(DISTINCT person.id) AS person_count
FROM {{genres_per_show}}
LEFT JOIN raw_cast USING (show_id)
GROUP BY genre
