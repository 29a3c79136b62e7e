SELECT 'shape' AS section, position, label, NULL::VARCHAR AS author, NULL::DOUBLE AS value, n
FROM (VALUES (1, 'rows', (SELECT count(*) FROM books)),
             (2, 'columns', (SELECT count(*) - 1 FROM (DESCRIBE books))),
             (3, 'genres', (SELECT count(*) FROM genre_counts))) shape(position, label, n)
UNION ALL
SELECT 'histogram', bin + 1, NULL, NULL, lower_edge, n_books FROM rating_histogram
UNION ALL
SELECT 'top_genres', position, genre, NULL, NULL, n_books FROM top_genres
UNION ALL
SELECT 'correlation', position, NULL, NULL, corr, NULL
FROM correlation_matrix
JOIN (VALUES (1, 'rating', 'number_of_reviews_x'), (2, 'rating', 'price_x'),
             (3, 'number_of_reviews_x', 'price_x')) wanted(position, col_a, col_b) USING (col_a, col_b)
UNION ALL
SELECT 'top_authors', position, NULL, author, mean_rating, NULL FROM top_authors
UNION ALL
SELECT 'gems', (row_number() OVER (ORDER BY row_id))::INT, book_name, author, rating, NULL
FROM hidden_gems
WHERE shown
