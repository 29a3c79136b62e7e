SELECT CASE WHEN update_id IS NULL THEN 'kept' WHEN row_id IS NULL THEN 'inserted' ELSE 'updated' END AS status,
       coalesce(row_id, update_id) AS source_id, book_name, author,
       if(update_id IS NULL, b.rating, u.rating) AS rating,
       if(update_id IS NULL, number_of_reviews_x, number_of_reviews) AS number_of_reviews_x,
       if(update_id IS NULL, price_x, price) AS price_x,
       observed_at
FROM books b
FULL JOIN latest_updates u USING (book_name, author)
WHERE withdrawn IS NOT TRUE
