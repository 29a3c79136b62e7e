WITH points AS (
    SELECT row_id, cluster, (row_id IN (SELECT row_id FROM tfidf_weights))::INT AS sq_length FROM assign_clusters
),
mean_distances AS (
    SELECT p.row_id, q.cluster = p.cluster AS is_own,
           avg(round(p.sq_length + q.sq_length - 2 * coalesce(score, 0), 13)) AS distance
    FROM points p
    JOIN points q ON q.row_id <> p.row_id
    LEFT JOIN cosines c ON c.seed_row_id = p.row_id AND c.row_id = q.row_id
    GROUP BY p.row_id, p.cluster, q.cluster
),
sides AS (
    SELECT cluster, min(distance) FILTER (is_own) AS a, min(distance) FILTER (NOT is_own) AS b
    FROM points LEFT JOIN mean_distances USING (row_id)
    GROUP BY row_id, cluster
),
scores AS (
    SELECT cluster,
           CASE WHEN b IS NULL THEN NULL
                WHEN a IS NULL OR greatest(a, b) = 0 THEN 0
                ELSE (b - a) / greatest(a, b) END AS score
    FROM sides
)
SELECT cluster, count(*) AS n_books, avg(score) AS silhouette, (SELECT avg(score) FROM scores) AS overall
FROM scores
GROUP BY cluster
