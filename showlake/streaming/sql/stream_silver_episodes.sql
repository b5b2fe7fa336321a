SELECT * FROM {{silver_episodes}}
