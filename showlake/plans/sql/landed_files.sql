-- DuckDB also accepts trailing commas and NaN, so bodies with those are tested against Python's parser instead.
WITH keyed AS (
    SELECT *, nullif(regexp_extract(file_path, '^raw/(shows|episodes|cast)/', 1), '') AS entity,
        CASE WHEN json_valid(body) THEN body END::JSON AS document
    FROM landing_files
)
SELECT *,
    CASE WHEN entity <> 'shows'
        THEN TRY_CAST(regexp_extract(file_path, 'show_([0-9]+)_' || entity, 1) AS BIGINT) END AS show_id,
    coalesce(json_type(document) = 'ARRAY' AND list_has_all(['OBJECT'], json_type(document, '$[*]')), false) AS readable
FROM keyed
