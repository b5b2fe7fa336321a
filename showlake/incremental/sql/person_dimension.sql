SELECT person.id AS person_id,
    first(person.name ORDER BY ingest_time DESC, person.name DESC)
        FILTER (person.name IS NOT NULL) AS person_name,
    first(person.gender ORDER BY ingest_time DESC, person.gender DESC)
        FILTER (person.gender IS NOT NULL) AS gender,
    first(person.birthday ORDER BY ingest_time DESC, person.birthday DESC)
        FILTER (person.birthday IS NOT NULL) AS birthday,
    first(person.country.name ORDER BY ingest_time DESC, person.country.name DESC)
        FILTER (person.country.name IS NOT NULL) AS country,
    count(DISTINCT person.name) AS name_count, count(DISTINCT show_id) AS show_count,
    min(ingest_time) AS first_seen, max(ingest_time) AS last_seen
FROM raw_cast
WHERE person.id IS NOT NULL
GROUP BY person.id
