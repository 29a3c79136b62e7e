SELECT row_id, book_name, author, rating, number_of_reviews_x, row_number() OVER (ORDER BY row_id) <= 5 AS shown
FROM books
WHERE rating > 4.5 AND number_of_reviews_x < 500
