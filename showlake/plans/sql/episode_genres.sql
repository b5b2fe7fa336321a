SELECT episode_id, show_name, genre
FROM {{silver_episodes}}
LEFT JOIN {{silver_shows}} USING (show_id)
