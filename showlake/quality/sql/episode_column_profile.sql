WITH cells(column_name, exact, number, text) AS (
    SELECT 'id', id::VARCHAR, id::DOUBLE, NULL::VARCHAR FROM raw_episodes
    UNION ALL SELECT 'show_id', show_id::VARCHAR, show_id, NULL FROM raw_episodes
    UNION ALL SELECT 'season', season::VARCHAR, season, NULL FROM raw_episodes
    UNION ALL SELECT 'number', number::VARCHAR, number, NULL FROM raw_episodes
    UNION ALL SELECT 'runtime', runtime::VARCHAR, runtime, NULL FROM raw_episodes
    UNION ALL SELECT 'rating.average', (rating.average + 0)::VARCHAR, rating.average, NULL FROM raw_episodes
    UNION ALL SELECT 'url', url, NULL, url FROM raw_episodes
    UNION ALL SELECT 'name', name, NULL, name FROM raw_episodes
    UNION ALL SELECT 'airdate', airdate, NULL, airdate FROM raw_episodes
    UNION ALL SELECT 'type', type, NULL, type FROM raw_episodes
    UNION ALL SELECT 'summary', summary, NULL, summary FROM raw_episodes
), profiled(column_name, is_text) AS (
    SELECT unnest(['id', 'show_id', 'season', 'number', 'runtime', 'rating.average']), false
    UNION ALL SELECT unnest(['url', 'name', 'airdate', 'type', 'summary']), true
)
SELECT p.column_name, count(c.column_name) AS row_count, row_count - count(exact) AS null_count,
    count(DISTINCT exact) AS distinct_count,
    CASE WHEN is_text THEN count(*) FILTER (trim(text, ' ') = '') END AS blank_count, max(length(text)) AS max_length,
    min(number) FILTER (NOT isnan(number)) AS min_value, max(number) FILTER (NOT isnan(number)) AS max_value
FROM profiled p
LEFT JOIN cells c ON c.column_name = p.column_name
GROUP BY p.column_name, is_text
