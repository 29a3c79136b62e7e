SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY place))::INT AS rank,
       row_id, book_name, author, rating, leg
FROM (
    SELECT *
    FROM hybrid_entries
    QUALIFY place = min(place) OVER (
        PARTITION BY query_id, book_name, author, rating, number_of_reviews_x, price_x, number_of_reviews_y,
                     price_y, description, listening_time, ranks_and_genre
    )
)
QUALIFY rank <= 5
