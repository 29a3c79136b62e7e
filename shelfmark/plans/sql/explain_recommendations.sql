SELECT query_id, rank, c.row_id, a.term, a.weight * b.weight AS contribution,
       (row_number() OVER (PARTITION BY query_id, rank ORDER BY round(contribution, 9) DESC, a.term))::INT AS position
FROM recommend_content c
JOIN seed_weights a USING (query_id)
JOIN tfidf_weights b ON b.row_id = c.row_id AND b.term = a.term
QUALIFY position <= 3
