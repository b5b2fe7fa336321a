SELECT show_id, person.id AS person_id, person.name AS person_name, person.gender AS gender,
    person.country.name AS country, person.birthday AS birthday, "character".name AS character_name, self, voice
FROM raw_cast
