SELECT book_name, author, rating, number_of_reviews, price, update_id, observed_at
FROM latest_updates
WHERE NOT withdrawn
