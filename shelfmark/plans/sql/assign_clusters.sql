SELECT row_id, l.cluster_no AS cluster,
       sq_length + coalesce(sum(pow(w.weight - coalesce(c.weight, 0), 2) - pow(coalesce(c.weight, 0), 2)), 0)
           AS sq_distance
FROM books
LEFT JOIN tfidf_weights w USING (row_id)
JOIN centre_lengths l ON true
LEFT JOIN start_centroids c ON c.cluster_no = l.cluster_no AND c.term = w.term
GROUP BY row_id, l.cluster_no, sq_length
QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY round(sq_distance, 9), l.cluster_no) = 1
