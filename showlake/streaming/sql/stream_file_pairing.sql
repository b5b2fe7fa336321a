WITH files AS (
    SELECT show_id, entity, file_path, landed_at FROM {{landed_files}} WHERE show_id IS NOT NULL
)
SELECT coalesce(e.show_id, c.show_id) AS show_id, e.file_path AS episodes_path, c.file_path AS cast_path,
    CASE WHEN e.show_id = c.show_id THEN greatest(e.landed_at, c.landed_at) END AS ready_at
FROM (FROM files WHERE entity = 'episodes') e
FULL JOIN (FROM files WHERE entity = 'cast') c
    ON e.show_id = c.show_id AND abs(epoch_us(e.landed_at) - epoch_us(c.landed_at)) <= 3600000000
