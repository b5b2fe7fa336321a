SELECT file_path, entity, show_id,
    CASE
        WHEN entity IS NULL THEN 'foreign'
        WHEN regexp_full_match(body, '[ \t\r\n]*') THEN 'blank'
        WHEN document IS NULL THEN 'malformed'
        WHEN NOT readable THEN 'not_records'
        WHEN entity <> 'shows' AND show_id IS NULL THEN 'no_key'
        ELSE 'ok'
    END AS verdict,
    CASE WHEN verdict IN ('ok', 'no_key') THEN json_array_length(document)::BIGINT END AS record_count
FROM {{landed_files}}
