WITH declared(field_name, expected) AS (
    VALUES ('id', 'BIGINT'), ('season', 'BIGINT'), ('number', 'BIGINT'), ('runtime', 'BIGINT'), ('url', 'VARCHAR'),
        ('name', 'VARCHAR'), ('airdate', 'VARCHAR'), ('type', 'VARCHAR'), ('summary', 'VARCHAR'), ('rating', 'OBJECT')
), fields AS (
    SELECT file_path, record,
        unnest(list_distinct(json_keys(record) || (SELECT list(field_name) FROM declared))) AS field_name
    FROM {{landed_records}}
    WHERE entity = 'episodes'
)
SELECT file_path, field_name,
    CASE
        WHEN expected IS NULL THEN 'unexpected'
        WHEN NOT json_exists(record, '$.' || field_name) THEN 'missing'
        WHEN replace(json_type(record, '$.' || field_name), 'UBIG', 'BIG') NOT IN (expected, 'NULL')
            THEN 'type_mismatch'
    END AS problem,
    count(*) AS object_count
FROM fields
LEFT JOIN declared USING (field_name)
WHERE problem IS NOT NULL
GROUP BY ALL
