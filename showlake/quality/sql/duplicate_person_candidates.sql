SELECT translate(trim(regexp_replace(person_name, ' +', ' ', 'g'), ' '),
        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS name_key,
    birthday, count(DISTINCT person_id) AS id_count, min(person_id) AS kept_person_id,
    count(DISTINCT show_id) AS show_count
FROM {{silver_cast}}
WHERE person_id IS NOT NULL AND birthday <> '' AND name_key <> ''
GROUP BY name_key, birthday
HAVING id_count > 1
