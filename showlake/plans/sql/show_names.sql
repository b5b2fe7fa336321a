SELECT DISTINCT show_id, show_name FROM {{silver_shows}}
