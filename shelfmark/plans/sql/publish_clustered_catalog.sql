SELECT cluster, count(*) AS n_books, count(rating) AS n_rated,
       coalesce(sum(n_terms), 0)::BIGINT AS n_weights, min(row_id) AS first_row_id
FROM books
JOIN assign_clusters USING (row_id)
LEFT JOIN (SELECT row_id, count(*) AS n_terms FROM tfidf_weights GROUP BY row_id) USING (row_id)
GROUP BY cluster
