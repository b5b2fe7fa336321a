WITH credits AS {{distinct_credits}}
SELECT a.person_id AS person_a, b.person_id AS person_b, count(*) AS shared_shows,
    dense_rank() OVER (ORDER BY count(*) DESC)::INTEGER AS pair_rank
FROM credits a
JOIN credits b ON a.show_id = b.show_id AND a.person_id < b.person_id
GROUP BY a.person_id, b.person_id
HAVING count(*) >= 2
