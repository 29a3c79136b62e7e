SELECT min(row_id) AS row_id, book_name, author, rating, number_of_reviews, price,
       description, listening_time, ranks_and_genre, count(*) AS n_copies
FROM catalog_detail
GROUP BY ALL
