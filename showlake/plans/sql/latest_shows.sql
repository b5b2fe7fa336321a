SELECT * FROM raw_shows
QUALIFY row_number() OVER (PARTITION BY id ORDER BY ingest_time DESC) = 1
