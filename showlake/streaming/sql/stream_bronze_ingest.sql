SELECT file_path AS ingest_file_name, entity, show_id, count(*) AS row_count FROM {{landed_records}} GROUP BY ALL
