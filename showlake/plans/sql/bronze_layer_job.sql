SELECT 'bronze_shows' AS table_name, count(*) AS row_count, count(DISTINCT ingest_file_name) AS file_count,
    count(DISTINCT id) AS show_count, count(*) - count(id) AS keyless_rows
FROM {{bronze_shows}}
UNION ALL
SELECT 'bronze_episodes', count(*), count(DISTINCT ingest_file_name), count(DISTINCT show_id), count(*) - count(show_id)
FROM {{bronze_episodes}}
UNION ALL
SELECT 'bronze_cast', count(*), count(DISTINCT ingest_file_name), count(DISTINCT show_id), count(*) - count(show_id)
FROM {{bronze_cast}}
