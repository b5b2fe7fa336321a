SELECT e.*, show_name, language, genre, s.runtime AS show_runtime
FROM (SELECT DISTINCT id AS episode_id, ingest_time, show_id, runtime AS episode_runtime FROM raw_episodes) e
LEFT JOIN {{silver_shows}} s ON s.show_id = e.show_id
