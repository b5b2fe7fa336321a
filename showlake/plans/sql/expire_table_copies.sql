WITH loads AS (
    SELECT id, date_trunc('month', make_timestamp(epoch_us(ingest_time)))::DATE AS load_month FROM raw_episodes
), copies AS (
    SELECT row_number() OVER (ORDER BY load_month)::INTEGER AS copy_no, load_month,
        (SELECT count(DISTINCT id) FROM loads WHERE loads.load_month <= months.load_month) AS row_count,
        row_number() OVER (ORDER BY load_month DESC) AS age
    FROM (SELECT DISTINCT load_month FROM loads) months
)
SELECT * EXCLUDE (age), CASE age WHEN 1 THEN 'current' WHEN 2 THEN 'retained' ELSE 'expired' END AS state,
    if(age <= 2, row_count, 0) AS rows_left
FROM copies
