SELECT row_id, book_name, number_of_reviews_x, rating, rating >= 4 AS in_dashboard,
       rating > 4.5 AND number_of_reviews_x < 500 AS is_gem
FROM books
WHERE rating IS NOT NULL AND number_of_reviews_x IS NOT NULL
