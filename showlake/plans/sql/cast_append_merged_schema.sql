SELECT show_id, person.id AS person_id, person.name AS person_name, person.birthday AS birthday,
    NULL::VARCHAR AS deathday, person.country.name AS country, "character".name AS character_name,
    self, voice, NULL::BIGINT AS billing_order, ingest_time
FROM raw_cast
UNION ALL
SELECT show_id, person.id, person.name, person.birthday, person.deathday, person.country.name, "character".name,
    self, NULL, billing_order, ingest_time
FROM raw_cast_v2
