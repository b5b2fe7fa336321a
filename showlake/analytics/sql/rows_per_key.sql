SELECT key_kind, key_id, count(*) AS row_count
FROM (SELECT 'show' AS key_kind, show_id AS key_id FROM raw_episodes UNION ALL SELECT 'person', person.id FROM raw_cast)
WHERE key_id IS NOT NULL
GROUP BY ALL
