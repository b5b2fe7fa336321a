WITH spelled AS (
    SELECT doc_id, item_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT doc_id, text FROM documents UNION ALL BY NAME SELECT item_id, text FROM benchmark)
), windows AS (
    SELECT DISTINCT item_id, width, words[start:start + width - 1] AS passage
    FROM (SELECT *, least(len(words), 10) AS width FROM spelled WHERE item_id IS NOT NULL AND len(words) > 0),
        unnest(range(1, len(words) - width + 2)) starts(start)
), passages AS (
    SELECT doc_id, unnest([{'start': start, 'passage': words[start:start + width - 1]}
        FOR start IN range(1, len(words) - width + 2)], max_depth := 2)
    FROM spelled, (SELECT DISTINCT width FROM windows)
    WHERE doc_id IS NOT NULL
), hits AS (
    SELECT doc_id, count(DISTINCT word) AS n_hit, list_sort(list(DISTINCT item_id::VARCHAR)) AS items
    FROM passages JOIN windows USING (passage), unnest(range(start, start + width)) covered(word)
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(len(items), 0) AS n_items,
    sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256, n_hit IS NOT NULL AS contaminated
FROM spelled LEFT JOIN hits USING (doc_id)
WHERE doc_id IS NOT NULL
