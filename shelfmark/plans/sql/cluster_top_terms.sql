SELECT cluster, (row_number() OVER (PARTITION BY cluster ORDER BY round(sum(weight) / size, 9) DESC, term))::INT AS rank,
       term, sum(weight) / size AS mean_weight, count(*) AS n_books
FROM (SELECT row_id, cluster, count(*) OVER (PARTITION BY cluster) AS size FROM assign_clusters)
JOIN tfidf_weights USING (row_id)
GROUP BY cluster, size, term
QUALIFY rank <= 10
