SELECT count(*) AS n_genres FROM genre_counts
