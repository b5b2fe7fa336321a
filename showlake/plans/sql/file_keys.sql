SELECT file_path, entity, show_id FROM {{landed_files}}
