SELECT genre, count(*) AS n_books, count(*) FILTER (rating >= 4) AS n_shown,
       count(*) FILTER (rating > 4.5 AND number_of_reviews_x < 500) AS n_gems, avg(rating) AS mean_rating
FROM engineer_features
GROUP BY genre
