SELECT *,
    CASE WHEN regexp_full_match(airdate, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND airdate >= '0001'
        THEN TRY_CAST(airdate AS DATE) END AS airdate_date,
    coalesce(year(airdate_date), 9999)::INTEGER AS airdate_year
FROM raw_episodes
QUALIFY row_number() OVER (PARTITION BY id ORDER BY ingest_time DESC) = 1
