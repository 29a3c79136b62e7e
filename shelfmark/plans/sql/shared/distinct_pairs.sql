SELECT * EXCLUDE (rating_x, rating_y), (rating_x + rating_y) / 2 AS rating
FROM merge_catalogs
QUALIFY row_number() OVER (
    PARTITION BY book_name, author, number_of_reviews_x, price_x, number_of_reviews_y, price_y,
                 description, listening_time, ranks_and_genre, (rating_x + rating_y) / 2
    ORDER BY base_row_id, detail_row_id
) = 1
