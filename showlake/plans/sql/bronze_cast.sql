SELECT
    show_id,
    CASE WHEN json_type(record, '$.person.id') LIKE '%BIGINT'
        THEN TRY_CAST(record ->> '$.person.id' AS BIGINT) END AS person_id,
    CASE WHEN json_type(record, '$.person.name') = 'VARCHAR' THEN record ->> '$.person.name' END AS person_name,
    CASE WHEN json_type(record, '$.person.gender') = 'VARCHAR' THEN record ->> '$.person.gender' END AS person_gender,
    CASE WHEN json_type(record, '$.person.birthday') = 'VARCHAR'
        THEN record ->> '$.person.birthday' END AS person_birthday,
    CASE WHEN json_type(record, '$.person.country.name') = 'VARCHAR'
        THEN record ->> '$.person.country.name' END AS person_country_name,
    CASE WHEN json_type(record, '$.character.name') = 'VARCHAR'
        THEN record ->> '$.character.name' END AS character_name,
    CASE WHEN json_type(record, '$.self') = 'BOOLEAN' THEN (record ->> '$.self')::BOOLEAN END AS self,
    CASE WHEN json_type(record, '$.voice') = 'BOOLEAN' THEN (record ->> '$.voice')::BOOLEAN END AS voice,
    file_path AS ingest_file_name
FROM {{landed_records}}
WHERE entity = 'cast'
