SELECT id AS show_id, coalesce(list_distinct(genres), []) AS labels,
    if(len(labels) > 0, if(id % 7 = 0, 'test', 'train'), 'unlabelled') AS split
FROM {{latest_shows}}
