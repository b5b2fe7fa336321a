WITH all_files AS (
    FROM landing_files
), early AS (
    WITH landing_files AS (FROM all_files WHERE landed_at < TIMESTAMPTZ '2025-07-04 00:00:00+00')
    FROM {{full_refresh_job}}
)
SELECT run_no, layer, table_name, if(run_no < rebuilt_in, early.row_count, whole.row_count) AS row_count
FROM early
JOIN {{full_refresh_job}} whole USING (layer, table_name)
JOIN (VALUES ('bronze', 2), ('silver', 4), ('gold', 5)) stages(layer, rebuilt_in) USING (layer),
    unnest([1, 2, 3, 4, 5]) runs(run_no)
