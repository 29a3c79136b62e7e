SELECT grouping(b.genre) = 1 AS is_total, coalesce(b.genre, 'All') AS genre, step::INT AS step,
       count(*) AS n_books, count(DISTINCT book_name) AS n_titles, avg(rating) AS mean_rating
FROM engineer_features b
JOIN range(51) steps(step) ON rating >= step::DOUBLE / 10
GROUP BY GROUPING SETS ((b.genre, steps.step), (steps.step))
