SELECT rank::INT AS position, genre, n_books FROM genre_counts WHERE rank <= 10
