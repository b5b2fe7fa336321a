SELECT * EXCLUDE (ingest_time) FROM {{landed_episodes}}
