SELECT DISTINCT show_id, person.id AS person_id
FROM raw_cast
WHERE show_id IS NOT NULL AND person.id IS NOT NULL
