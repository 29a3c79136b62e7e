SELECT s.query_id,
       (row_number() OVER (PARTITION BY s.query_id ORDER BY round(coalesce(c.score, 0), 9) DESC, b.row_id) - 1)::INT
           AS rank,
       b.row_id, b.book_name, b.author, b.rating, coalesce(c.score, 0) AS score
FROM resolve_seed s
JOIN books b ON s.status = 'found'
LEFT JOIN seed_similarity c ON c.query_id = s.query_id AND c.row_id = b.row_id
QUALIFY rank BETWEEN 1 AND 10
