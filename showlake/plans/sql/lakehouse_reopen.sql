WITH raw_shows AS (
    SELECT *, {'average': rating_average} AS rating, {'id': network_id, 'name': network_name} AS network,
        {'id': webchannel_id, 'name': webchannel_name} AS webchannel
    FROM {{landed_shows}}
), raw_episodes AS (
    SELECT *, {'average': rating_average} AS rating FROM {{landed_episodes}}
), raw_cast AS (
    SELECT show_id, self, voice, {'name': character_name} AS "character",
        {'id': person_id, 'name': person_name, 'gender': person_gender, 'birthday': person_birthday,
            'country': {'name': person_country_name}} AS person
    FROM {{bronze_cast}}
), described AS (
    SELECT 'bronze_shows' AS table_name, count(*) AS row_count,
        {'type': typeof(any_value(COLUMNS(*))), 'filled': count(COLUMNS(*))} FROM {{bronze_shows}}
    UNION ALL BY NAME
    SELECT 'bronze_episodes' AS table_name, count(*) AS row_count,
        {'type': typeof(any_value(COLUMNS(*))), 'filled': count(COLUMNS(*))} FROM {{bronze_episodes}}
    UNION ALL BY NAME
    SELECT 'bronze_cast' AS table_name, count(*) AS row_count,
        {'type': typeof(any_value(COLUMNS(*))), 'filled': count(COLUMNS(*))} FROM {{bronze_cast}}
    UNION ALL BY NAME
    SELECT 'silver_shows' AS table_name, count(*) AS row_count,
        {'type': typeof(any_value(COLUMNS(*))), 'filled': count(COLUMNS(*))} FROM {{silver_shows}}
    UNION ALL BY NAME
    SELECT 'silver_episodes' AS table_name, count(*) AS row_count,
        {'type': typeof(any_value(COLUMNS(*))), 'filled': count(COLUMNS(*))} FROM {{silver_episodes}}
    UNION ALL BY NAME
    SELECT 'silver_cast' AS table_name, count(*) AS row_count,
        {'type': typeof(any_value(COLUMNS(*))), 'filled': count(COLUMNS(*))} FROM {{silver_cast}}
    UNION ALL BY NAME
    SELECT 'fact_show_data' AS table_name, count(*) AS row_count,
        {'type': typeof(any_value(COLUMNS(*))), 'filled': count(COLUMNS(*))} FROM {{fact_show_data}}
    UNION ALL BY NAME
    SELECT 'episodes_per_season' AS table_name, count(*) AS row_count,
        {'type': typeof(any_value(COLUMNS(*))), 'filled': count(COLUMNS(*))} FROM {{episodes_per_season}}
    UNION ALL BY NAME
    SELECT 'avg_runtime_per_show' AS table_name, count(*) AS row_count,
        {'type': typeof(any_value(COLUMNS(*))), 'filled': count(COLUMNS(*))} FROM {{avg_runtime_per_show}}
    UNION ALL BY NAME
    SELECT 'top_cast_members' AS table_name, count(*) AS row_count,
        {'type': typeof(any_value(COLUMNS(*))), 'filled': count(COLUMNS(*))} FROM {{top_cast_members}}
    UNION ALL BY NAME
    SELECT 'most_common_genres' AS table_name, count(*) AS row_count,
        {'type': typeof(any_value(COLUMNS(*))), 'filled': count(COLUMNS(*))} FROM {{most_common_genres}}
)
SELECT table_name, column_name,
    CASE facts.type
        WHEN 'VARCHAR' THEN 'string' WHEN 'VARCHAR[]' THEN 'array<string>' WHEN 'INTEGER' THEN 'int'
        ELSE lower(facts.type)
    END AS data_type,
    row_count, row_count - facts.filled AS null_count
FROM (UNPIVOT described ON COLUMNS(* EXCLUDE (table_name, row_count)) INTO NAME column_name VALUE facts)
