WITH labelled AS (
    SELECT *, count(*) OVER (PARTITION BY cluster, genre) AS n_genre
    FROM engineer_features
    JOIN assign_clusters USING (row_id)
)
SELECT cluster, count(*) AS n_books, count(DISTINCT author) AS n_authors, avg(rating) AS mean_rating,
       avg(price_x) AS mean_price, count(*) FILTER (rating > 4.5 AND number_of_reviews_x < 500) AS n_gems,
       first(genre ORDER BY n_genre DESC, genre) AS top_genre, max(n_genre) AS n_top_genre
FROM labelled
GROUP BY cluster
