WITH outlets AS (
    SELECT id AS show_id, rating.average AS score,
        unnest(['network', 'web']) AS channel_kind, unnest([network, webchannel]) AS channel
    FROM {{latest_shows}}
), members AS (
    SELECT *, count(channel.name) OVER (PARTITION BY channel_kind, channel) AS name_uses
    FROM outlets
    LEFT JOIN (
        SELECT show_id, count(*) AS episodes, count(runtime) AS timed, sum(runtime) AS minutes
        FROM {{latest_episodes}}
        GROUP BY show_id
    ) USING (show_id)
    WHERE channel.id IS NOT NULL
)
SELECT channel_kind, channel.id AS channel_id,
    first(channel.name ORDER BY name_uses DESC, channel.name) AS channel_name,
    count(*) AS show_count, coalesce(sum(episodes), 0)::BIGINT AS episode_count,
    sum(minutes) / nullif(sum(timed), 0) AS avg_runtime, avg(score) FILTER (score BETWEEN 0 AND 10) AS avg_show_rating,
    dense_rank() OVER (PARTITION BY channel_kind ORDER BY count(*) DESC)::INTEGER AS channel_rank
FROM members
GROUP BY channel_kind, channel.id
