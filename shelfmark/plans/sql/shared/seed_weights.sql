SELECT query_id, row_id AS seed_row_id, term, weight
FROM resolve_seed
JOIN tfidf_weights USING (row_id)
