SELECT b.row_id AS base_row_id, d.row_id AS detail_row_id, b.book_name, b.author,
       b.rating AS rating_x, b.number_of_reviews AS number_of_reviews_x, b.price AS price_x,
       d.rating AS rating_y, d.number_of_reviews AS number_of_reviews_y, d.price AS price_y,
       description, listening_time, ranks_and_genre
FROM catalog_base b
JOIN catalog_detail d ON b.book_name IS NOT DISTINCT FROM d.book_name AND b.author IS NOT DISTINCT FROM d.author
