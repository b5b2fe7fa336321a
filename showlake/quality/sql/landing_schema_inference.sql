WITH RECURSIVE nodes(entity, field_path, node) AS (
    SELECT entity, NULL::VARCHAR, record FROM {{landed_records}}
    UNION ALL
    SELECT entity, concat_ws('.', field_path, unnest(json_keys(node))), unnest(json_extract(node, '$.*'))
    FROM nodes
    WHERE json_type(node) = 'OBJECT'
), fields AS (
    SELECT entity, field_path, nullif(json_type(node), 'NULL') AS kind FROM nodes WHERE field_path IS NOT NULL
)
SELECT entity, field_path,
    CASE
        WHEN bool_and(kind IN ('BIGINT', 'UBIGINT')) THEN 'bigint'
        WHEN bool_and(kind IN ('BIGINT', 'UBIGINT', 'DOUBLE')) THEN 'double'
        WHEN bool_and(kind = 'BOOLEAN') THEN 'boolean'
        WHEN bool_and(kind = 'ARRAY') THEN 'array'
        WHEN bool_and(kind = 'OBJECT') THEN 'struct'
        ELSE 'string'
    END AS inferred_type,
    count(*) AS present_count, count(*) - count(kind) AS null_count
FROM fields
GROUP BY entity, field_path
