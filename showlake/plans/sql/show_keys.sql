SELECT DISTINCT id AS show_id FROM raw_shows
