WITH versions AS (
    SELECT v.show_id, v.season, count(*) AS copies, v.ingest_time = latest.ingest_time AS is_current,
        v.show_id IS NOT DISTINCT FROM latest.show_id AS stayed
    FROM raw_episodes v
    JOIN {{latest_episodes}} latest ON latest.id = v.id
    GROUP BY v.id, v.ingest_time, v.show_id, v.season, latest.ingest_time, latest.show_id
)
SELECT show_id, sum(copies)::BIGINT AS raw_rows, sum(copies - 1)::BIGINT AS repeated_rows,
    count(*) FILTER (stayed AND NOT is_current) AS superseded_rows, count(*) FILTER (NOT stayed) AS moved_rows,
    count(*) FILTER (is_current) AS silver_rows, count(DISTINCT [season]) FILTER (is_current) AS season_rows
FROM versions
GROUP BY show_id
