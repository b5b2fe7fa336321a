-- Each episode's latest row of a month counts from that month until the month of its next row.
WITH monthly AS (
    SELECT id, show_id, season, date_trunc('month', timezone('UTC', ingest_time))::DATE AS since
    FROM raw_episodes
    QUALIFY row_number() OVER (PARTITION BY id, since ORDER BY ingest_time DESC) = 1
), steps AS (
    SELECT since AS load_month, show_id, season, 1 AS step FROM monthly
    UNION ALL
    SELECT lead(since) OVER (PARTITION BY id ORDER BY since), show_id, season, -1 FROM monthly
), totals AS (
    SELECT load_month, show_id, season, sum(step) AS difference,
        sum(sum(step)) OVER (PARTITION BY show_id, season ORDER BY load_month) AS total
    FROM steps
    WHERE load_month IS NOT NULL
    GROUP BY load_month, show_id, season
)
SELECT load_month, show_id, season, (total - difference)::BIGINT AS count_before, total::BIGINT AS count_after
FROM totals
WHERE difference <> 0
