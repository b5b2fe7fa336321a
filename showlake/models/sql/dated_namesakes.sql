-- Pairs of ids with one name, whose birthdays tell whether they are one human.
WITH dated AS (
    SELECT DISTINCT person.id, replace(lower(person.name), ' ', '') AS name, person.birthday
    FROM raw_cast
    WHERE person.birthday <> '' AND trim(person.name) <> ''
)
SELECT DISTINCT a.id AS person_a, b.id AS person_b, a.birthday = b.birthday AS same_human
FROM dated a
JOIN dated b ON a.name = b.name AND a.id < b.id
