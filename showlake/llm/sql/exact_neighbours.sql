SELECT q.vec_id AS query_id, row_number() OVER (PARTITION BY q.vec_id ORDER BY score DESC, v.vec_id)::INTEGER AS rank,
    v.vec_id, score
FROM embeddings q
JOIN embeddings v ON v.vec_id <> q.vec_id,
    (SELECT list_dot_product(q.embedding::DOUBLE[], v.embedding::DOUBLE[]) AS score)
WHERE q.vec_id % 20 = 0
QUALIFY rank <= 20
