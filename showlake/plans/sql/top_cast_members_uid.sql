SELECT person_id, person_name, person_uid, count(DISTINCT show_id) AS show_count,
    dense_rank() OVER (ORDER BY count(DISTINCT show_id) DESC)::INTEGER AS cast_rank
FROM {{cast_schema_evolution}}
GROUP BY person_id, person_name, person_uid
