WITH predictors AS (SELECT unnest(['overall', 'genre', 'author', 'cluster']) AS predictor),
grouped AS (
    SELECT predictor, side, s.rating,
           CASE predictor WHEN 'genre' THEN genre WHEN 'author' THEN author WHEN 'cluster' THEN cluster::VARCHAR END
               AS name
    FROM split_train_test s
    JOIN engineer_features USING (row_id)
    JOIN assign_clusters USING (row_id)
    JOIN predictors ON true
),
scored AS (
    SELECT predictor, rating,
           avg(rating) FILTER (side = 'train') OVER (PARTITION BY predictor, name) AS group_mean,
           coalesce(group_mean, (SELECT avg(rating) FROM split_train_test WHERE side = 'train')) AS prediction
    FROM grouped
    QUALIFY side = 'test' AND rating IS NOT NULL
)
SELECT predictor, count(rating) AS n_scored,
       count(rating) FILTER (group_mean IS NULL AND predictor <> 'overall') AS n_fallback,
       sqrt(avg(pow(rating - prediction, 2))) AS rmse,
       count(*) FILTER (rating >= 4 AND round(prediction, 9) >= 4)
           / greatest(count(*) FILTER (round(prediction, 9) >= 4), 1) AS "precision",
       count(*) FILTER (rating >= 4 AND round(prediction, 9) >= 4)
           / greatest(count(*) FILTER (rating >= 4), 1) AS recall
FROM predictors
LEFT JOIN scored USING (predictor)
GROUP BY predictor
