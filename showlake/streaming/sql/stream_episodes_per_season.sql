SELECT * FROM {{episodes_per_season}}
