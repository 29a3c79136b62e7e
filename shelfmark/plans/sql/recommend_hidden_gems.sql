SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY round(score, 9) DESC, g.row_id))::INT AS rank,
       g.row_id, g.book_name, g.author, g.rating, score
FROM seed_similarity c
JOIN resolve_seed s USING (query_id)
JOIN hidden_gems g ON g.row_id = c.row_id
WHERE NOT (g.book_name = s.book_name AND g.author = s.author)
QUALIFY rank <= 5
