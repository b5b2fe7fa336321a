-- Every run of three lines, or of fewer with 200 characters, is compared with every other. Nothing is hashed.
WITH lines AS (
    SELECT doc_id, unnest(string_split(text, chr(10))) AS line,
        unnest(range(len(string_split(text, chr(10))))) AS number
    FROM documents
), filled AS (
    SELECT *, trim(line, ' ' || chr(9) || chr(13)) AS content FROM lines WHERE content <> ''
), ahead AS (
    SELECT doc_id, number, list(content) OVER next_three AS contents, list(number) OVER next_three AS numbers
    FROM filled
    WINDOW next_three AS (PARTITION BY doc_id ORDER BY number ROWS BETWEEN CURRENT ROW AND 2 FOLLOWING)
), later_runs AS (
    SELECT doc_id, numbers[:size] AS numbers
    FROM ahead, unnest(range(1, len(contents) + 1)) sizes(size)
    WHERE size = 3 OR length(array_to_string(contents[:size], '')) >= 200
    QUALIFY row_number() OVER (PARTITION BY contents[:size] ORDER BY doc_id, number) > 1
), removed AS (
    SELECT DISTINCT doc_id, unnest(numbers) AS number, true AS gone FROM later_runs
), rebuilt AS (
    SELECT doc_id, coalesce(string_agg(line, chr(10) ORDER BY number) FILTER (gone IS NULL), '') AS text,
        count(gone) AS n_removed_lines
    FROM lines LEFT JOIN removed USING (doc_id, number)
    GROUP BY doc_id
)
SELECT doc_id, rebuilt.text, coalesce(n_removed_lines, 0) AS n_removed_lines
FROM documents LEFT JOIN rebuilt USING (doc_id)
