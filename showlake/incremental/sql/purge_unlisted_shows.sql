WITH episodes AS (FROM raw_episodes), credits AS (FROM raw_cast), old_rows AS (
    FROM {{layer_rows}}
), new_rows AS (
    WITH raw_episodes AS (FROM episodes WHERE show_id IS NULL OR show_id IN (SELECT id FROM raw_shows)),
        raw_cast AS (FROM credits WHERE show_id IS NULL OR show_id IN (SELECT id FROM raw_shows))
    FROM {{layer_rows}}
)
SELECT table_name, rows_before, rows_after, rows_removed, rows_added FROM {{layer_changes}}
