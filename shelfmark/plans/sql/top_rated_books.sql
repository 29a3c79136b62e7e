SELECT (row_number() OVER (ORDER BY rating DESC, row_id))::INT AS position, row_id, book_name, author, rating
FROM books
WHERE rating >= 4
QUALIFY position <= 5
