SELECT file_path, landed_at, entity, show_id,
    unnest(json_extract(document, '$[*]')) AS record,
    unnest(range(json_array_length(document)::BIGINT)) AS record_index
FROM {{landed_files}}
WHERE readable AND entity IS NOT NULL
