SELECT query_id, b.row_id, seed_row_id, sum(a.weight * b.weight) AS score
FROM seed_weights a
JOIN tfidf_weights b USING (term)
GROUP BY query_id, b.row_id, seed_row_id
