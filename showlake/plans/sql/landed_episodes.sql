SELECT
    show_id,
    CASE WHEN json_type(record, '$.id') LIKE '%BIGINT' THEN TRY_CAST(record ->> '$.id' AS BIGINT) END AS id,
    CASE WHEN json_type(record, '$.url') = 'VARCHAR' THEN record ->> '$.url' END AS url,
    CASE WHEN json_type(record, '$.name') = 'VARCHAR' THEN record ->> '$.name' END AS name,
    CASE WHEN json_type(record, '$.season') LIKE '%BIGINT'
        THEN TRY_CAST(record ->> '$.season' AS BIGINT) END AS season,
    CASE WHEN json_type(record, '$.number') LIKE '%BIGINT'
        THEN TRY_CAST(record ->> '$.number' AS BIGINT) END AS number,
    CASE WHEN json_type(record, '$.airdate') = 'VARCHAR' THEN record ->> '$.airdate' END AS airdate,
    CASE WHEN json_type(record, '$.runtime') LIKE '%BIGINT'
        THEN TRY_CAST(record ->> '$.runtime' AS BIGINT) END AS runtime,
    CASE WHEN json_type(record, '$.type') = 'VARCHAR' THEN record ->> '$.type' END AS type,
    CASE WHEN json_type(record, '$.rating.average') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
        THEN (record ->> '$.rating.average')::DOUBLE END AS rating_average,
    CASE WHEN json_type(record, '$.summary') = 'VARCHAR' THEN record ->> '$.summary' END AS summary,
    file_path AS ingest_file_name,
    (landed_at, file_path, record_index) AS ingest_time
FROM {{landed_records}}
WHERE entity = 'episodes'
