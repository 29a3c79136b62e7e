SELECT reader_id, book_name, author, row_id, rating, rated_at, rating_id
FROM reader_ratings
JOIN (SELECT book_name, author, min(row_id) AS row_id FROM books GROUP BY ALL) USING (book_name, author)
WHERE reader_id IS NOT NULL AND rated_at IS NOT NULL AND rating BETWEEN 1 AND 5
QUALIFY row_number() OVER (PARTITION BY reader_id, row_id ORDER BY rated_at DESC, rating_id DESC) = 1
