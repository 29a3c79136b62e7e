SELECT author, book_name, avg(rating) AS rating, count(*) AS n_ratings
FROM books
WHERE rating IS NOT NULL
GROUP BY author, book_name
