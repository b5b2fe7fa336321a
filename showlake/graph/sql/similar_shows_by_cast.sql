WITH credits AS (
    SELECT *, count(*) OVER (PARTITION BY show_id) AS size FROM {{distinct_credits}} QUALIFY size >= 3
)
SELECT a.show_id AS show_a, b.show_id AS show_b, count(*) AS shared_people,
    count(*) / (a.size + b.size - count(*)) AS similarity
FROM credits a
JOIN credits b ON a.person_id = b.person_id AND a.show_id < b.show_id
GROUP BY a.show_id, b.show_id, a.size, b.size
HAVING similarity >= 0.5
