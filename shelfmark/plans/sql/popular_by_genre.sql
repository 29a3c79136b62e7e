SELECT genre, (row_number() OVER (PARTITION BY genre ORDER BY popularity DESC, row_id))::INT AS rank,
       row_id, book_name, author, rating, popularity
FROM engineer_features
WHERE rating IS NOT NULL
QUALIFY rank <= 5
