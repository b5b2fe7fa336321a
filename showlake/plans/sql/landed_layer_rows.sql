-- The landed records stand in for the raw tables, with their place of landing as the version order.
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
)
FROM {{layer_rows}}
