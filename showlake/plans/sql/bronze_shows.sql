SELECT * EXCLUDE (ingest_time) FROM {{landed_shows}}
