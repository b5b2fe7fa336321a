WITH judged AS (
    SELECT id AS episode_id, show_id, concat_ws(',',
        CASE WHEN show_id IS NULL OR show_id NOT IN (SELECT id FROM raw_shows) THEN 'unknown_show' END,
        CASE WHEN season IS NULL THEN 'no_season' END,
        CASE WHEN airdate <> '' AND airdate_date IS NULL THEN 'bad_airdate' END,
        CASE WHEN runtime <= 0 THEN 'bad_runtime' END,
        CASE WHEN rating.average NOT BETWEEN 0 AND 10 THEN 'bad_rating' END
    ) AS reasons
    FROM {{latest_episodes}}
)
SELECT episode_id, show_id, reasons = '' AS passed, reasons FROM judged
