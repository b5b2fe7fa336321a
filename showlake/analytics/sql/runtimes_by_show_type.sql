SELECT s.type AS show_type, list(e.runtime) AS runtimes
FROM {{latest_episodes}} e
LEFT JOIN {{latest_shows}} s ON s.id = e.show_id
WHERE e.runtime IS NOT NULL
GROUP BY s.type
