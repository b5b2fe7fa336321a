SELECT id AS episode_id, if(runtime BETWEEN 1 AND 600, if(id % 7 = 0, 'test', 'train'), 'fill') AS split, runtime
FROM {{latest_episodes}}
