SELECT cluster_no, sum(weight * weight) AS sq_length FROM start_centroids GROUP BY cluster_no
