-- The mean is rounded in whole hundredths, halves away from zero.
SELECT show_id,
    (sign(sum(runtime)) * ((abs(sum(runtime)) * 200 + count(runtime)) // (2 * nullif(count(runtime), 0))))::DOUBLE / 100
        AS avg_runtime
FROM {{latest_episodes}}
GROUP BY show_id
