WITH bucketed AS (
    SELECT show_id, season, episode_count,
        (1024 * (rank() OVER (ORDER BY show_id NULLS FIRST) - 1) // count(*) OVER ())::INTEGER AS show_bucket,
        (1024 * (rank() OVER (ORDER BY season NULLS FIRST) - 1) // count(*) OVER ())::INTEGER AS season_bucket
    FROM {{episodes_per_season}}
)
SELECT *,
    list_sum([
        (((season_bucket >> i) & 1) + 2 * ((show_bucket >> i) & 1)) << (2 * i) FOR i IN range(10)
    ])::BIGINT AS z_key
FROM bucketed
