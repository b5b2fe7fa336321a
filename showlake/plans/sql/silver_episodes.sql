SELECT show_id, id AS episode_id, url, name AS episode_name, season, number AS episode_number, airdate, runtime,
    coalesce(type, 'Unknown') AS episode_type, rating.average AS rating_average
FROM {{latest_episodes}}
