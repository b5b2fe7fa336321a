WITH versions AS (
    SELECT * FROM raw_episodes
), old_fact AS (
    WITH raw_episodes AS (SELECT * FROM versions WHERE ingest_time < TIMESTAMPTZ '2025-06-30 00:00:00+00')
    SELECT * FROM {{fact_show_data}}
), compared AS (
    SELECT * EXCLUDE (is_new), bool_or(NOT is_new) AS in_old, bool_or(is_new) AS in_new
    FROM (SELECT *, false AS is_new FROM old_fact UNION ALL SELECT *, true FROM {{fact_show_data}})
    GROUP BY ALL
)
SELECT airdate_year, count(*) FILTER (in_old) AS rows_before, count(*) FILTER (in_new) AS rows_after,
    count(*) FILTER (NOT in_old) AS rows_added, count(*) FILTER (NOT in_new) AS rows_removed
FROM compared
GROUP BY airdate_year
