SELECT person_id, count(DISTINCT show_id) AS show_count, count(id) AS episode_count,
    coalesce(sum(runtime), 0)::BIGINT AS total_minutes,
    min(airdate_date) AS first_aired, max(airdate_date) AS last_aired,
    rank() OVER (ORDER BY total_minutes DESC) AS minutes_rank
FROM {{distinct_credits}}
LEFT JOIN {{latest_episodes}} USING (show_id)
GROUP BY person_id
