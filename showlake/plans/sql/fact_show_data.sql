SELECT DISTINCT e.show_id, s.show_name, s.language, s.genre, e.season, e.name AS episode_name, e.airdate, e.runtime,
    c.person_name AS cast_name, c.character_name, e.airdate_year
FROM {{latest_episodes}} e
LEFT JOIN {{silver_shows}} s ON s.show_id = e.show_id
LEFT JOIN {{silver_cast}} c ON c.show_id = e.show_id
