WITH seasons AS (
    SELECT show_id, list({'season': season, 'episodes': episode_count} ORDER BY season NULLS FIRST) AS seasons
    FROM {{episodes_per_season}}
    GROUP BY show_id
), people AS (
    SELECT show_id, list(person_id ORDER BY person_id) AS people FROM {{distinct_credits}} GROUP BY show_id
)
SELECT id, name, coalesce(list_sort(list_distinct(genres)), []) AS genres,
    coalesce(seasons.seasons, []) AS seasons, coalesce(people.people, []) AS "cast"
FROM {{latest_shows}}
LEFT JOIN seasons ON seasons.show_id = id
LEFT JOIN people ON people.show_id = id
