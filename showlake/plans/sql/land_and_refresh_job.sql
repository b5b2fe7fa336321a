-- A file name can't carry a negative key, so the rows of such a show are loaded without one.
WITH shows AS (
    FROM {{latest_shows}}
), episodes AS (
    SELECT * EXCLUDE (airdate_date, airdate_year) FROM {{latest_episodes}} WHERE show_id IN (SELECT id FROM shows)
), credits AS (
    FROM raw_cast WHERE show_id IN (SELECT id FROM shows)
), stored AS (
    WITH raw_shows AS (
        SELECT * REPLACE (
            {'average': if(isfinite(rating.average), rating.average, NULL)} AS rating,
            {'id': network.id, 'name': network.name} AS network,
            {'id': webchannel.id, 'name': webchannel.name} AS webchannel
        )
        FROM shows
    ), raw_episodes AS (
        SELECT * REPLACE (
            if(show_id < 0, NULL, show_id) AS show_id,
            {'average': if(isfinite(rating.average), rating.average, NULL)} AS rating
        )
        FROM episodes
    ), raw_cast AS (
        SELECT * REPLACE (
            if(show_id < 0, NULL, show_id) AS show_id,
            {'name': "character".name} AS "character",
            {'id': person.id, 'name': person.name, 'gender': person.gender, 'birthday': person.birthday,
                'country': {'name': person.country.name}} AS person
        )
        FROM credits
    )
    FROM {{layer_rows}}
)
SELECT layer, table_name, count(content) AS row_count,
    coalesce(sum(len(regexp_extract_all(content, '\w":null'))), 0)::BIGINT AS null_count
FROM stored
GROUP BY ALL
