SELECT show_id, 'episodes' AS entity, (SELECT count(*) FROM raw_episodes e WHERE e.show_id = k.show_id) AS record_count
FROM {{show_keys}} k
UNION ALL
SELECT show_id, 'cast', (SELECT count(*) FROM raw_cast c WHERE c.show_id = k.show_id)
FROM {{show_keys}} k
