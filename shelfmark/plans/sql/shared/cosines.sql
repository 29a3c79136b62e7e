SELECT a.row_id AS seed_row_id, b.row_id, sum(a.weight * b.weight) AS score
FROM tfidf_weights a
JOIN tfidf_weights b USING (term)
GROUP BY a.row_id, b.row_id
