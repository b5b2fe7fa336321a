SELECT
    CASE WHEN json_type(record, '$.id') LIKE '%BIGINT' THEN TRY_CAST(record ->> '$.id' AS BIGINT) END AS id,
    CASE WHEN json_type(record, '$.name') = 'VARCHAR' THEN record ->> '$.name' END AS name,
    CASE WHEN json_type(record, '$.language') = 'VARCHAR' THEN record ->> '$.language' END AS language,
    CASE WHEN json_type(record, '$.type') = 'VARCHAR' THEN record ->> '$.type' END AS type,
    CASE WHEN json_type(record, '$.status') = 'VARCHAR' THEN record ->> '$.status' END AS status,
    CASE WHEN json_type(record, '$.premiered') = 'VARCHAR' THEN record ->> '$.premiered' END AS premiered,
    CASE WHEN json_type(record, '$.runtime') LIKE '%BIGINT'
        THEN TRY_CAST(record ->> '$.runtime' AS BIGINT) END AS runtime,
    CASE WHEN json_type(record, '$.genres') = 'ARRAY' THEN [
        CASE WHEN json_type(genre) = 'VARCHAR' THEN genre ->> '$' END FOR genre IN json_extract(record, '$.genres[*]')
    ] END AS genres,
    CASE WHEN json_type(record, '$.rating.average') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
        THEN (record ->> '$.rating.average')::DOUBLE END AS rating_average,
    CASE WHEN json_type(record, '$.network.id') LIKE '%BIGINT'
        THEN TRY_CAST(record ->> '$.network.id' AS BIGINT) END AS network_id,
    CASE WHEN json_type(record, '$.network.name') = 'VARCHAR' THEN record ->> '$.network.name' END AS network_name,
    CASE WHEN json_type(record, '$.webChannel.id') LIKE '%BIGINT'
        THEN TRY_CAST(record ->> '$.webChannel.id' AS BIGINT) END AS webchannel_id,
    CASE WHEN json_type(record, '$.webChannel.name') = 'VARCHAR'
        THEN record ->> '$.webChannel.name' END AS webchannel_name,
    CASE WHEN json_type(record, '$.summary') = 'VARCHAR' THEN record ->> '$.summary' END AS summary,
    file_path AS ingest_file_name,
    (landed_at, file_path, record_index) AS ingest_time
FROM {{landed_records}}
WHERE entity = 'shows'
