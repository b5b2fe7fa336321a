SELECT id AS episode_id, if(rating.average BETWEEN 0 AND 10, if(id % 7 = 0, 'test', 'train'), 'unrated') AS split,
    CASE WHEN split <> 'unrated' THEN rating.average END AS rating_average
FROM {{latest_episodes}}
