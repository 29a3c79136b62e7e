SELECT feed, row_id, 'no_title' AS rule, NULL::DOUBLE AS value FROM feed_rows WHERE book_name IS NULL
UNION ALL SELECT feed, row_id, 'no_author', NULL FROM feed_rows WHERE author IS NULL
UNION ALL SELECT feed, row_id, 'no_rating', NULL FROM feed_rows WHERE rating IS NULL
UNION ALL SELECT feed, row_id, 'rating_range', rating FROM feed_rows WHERE rating NOT BETWEEN 0 AND 5
UNION ALL SELECT feed, row_id, 'negative_reviews', number_of_reviews FROM feed_rows WHERE number_of_reviews < 0
UNION ALL SELECT feed, row_id, 'negative_price', price FROM feed_rows WHERE price < 0
