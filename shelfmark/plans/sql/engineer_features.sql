SELECT *, coalesce(split_part(ranks_and_genre, ',', 1), '') AS genre,
       genre || ' ' || author || ' ' || description AS combined_features,
       rating * coalesce(number_of_reviews_x, 0) AS popularity
FROM books
