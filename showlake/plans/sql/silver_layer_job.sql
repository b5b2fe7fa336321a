SELECT 'silver_shows' AS table_name, count(*) AS row_count, count(DISTINCT show_id) AS show_count,
    count(*) - count(show_id) AS keyless_rows
FROM {{silver_shows}}
UNION ALL
SELECT 'silver_episodes', count(*), count(DISTINCT show_id), count(*) - count(show_id) FROM {{silver_episodes}}
UNION ALL
SELECT 'silver_cast', count(*), count(DISTINCT show_id), count(*) - count(show_id) FROM {{silver_cast}}
UNION ALL
SELECT 'fact_show_data', count(*), count(DISTINCT show_id), count(*) - count(show_id) FROM {{fact_show_data}}
