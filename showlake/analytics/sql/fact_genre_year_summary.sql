WITH fact AS (
    SELECT *, row_number() OVER (PARTITION BY genre, show_id, season, episode_name, airdate, runtime) = 1 AS is_first
    FROM {{fact_show_data}}
)
SELECT genre, airdate_year, count(DISTINCT show_id) AS show_count, count(*) FILTER (is_first) AS episode_count,
    coalesce(sum(runtime) FILTER (is_first), 0)::BIGINT AS total_minutes, count(DISTINCT cast_name) AS cast_name_count
FROM fact
GROUP BY genre, airdate_year
