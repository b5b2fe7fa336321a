SELECT id AS episode_id, show_id, airdate, airdate_date, airdate_year FROM {{latest_episodes}}
