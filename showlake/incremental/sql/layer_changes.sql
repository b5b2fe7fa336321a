-- Compares two results of layer_rows, named old_rows and new_rows. Zero equals minus zero.
WITH tallies AS (
    SELECT layer, table_name, count(content) FILTER (NOT is_new) AS had, count(content) FILTER (is_new) AS has
    FROM (SELECT *, false AS is_new FROM old_rows UNION ALL SELECT *, true FROM new_rows)
    GROUP BY layer, table_name, regexp_replace(content, '":-0\.0\b', '":0.0', 'g')
)
SELECT layer, table_name, sum(had)::BIGINT AS rows_before, sum(has)::BIGINT AS rows_after,
    sum(greatest(has - had, 0))::BIGINT AS rows_added, sum(greatest(had - has, 0))::BIGINT AS rows_removed
FROM tallies
GROUP BY ALL
