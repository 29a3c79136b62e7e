SELECT author, count(*) AS n_books, count(rating) AS n_rated, avg(rating) AS mean_rating
FROM books
GROUP BY author
