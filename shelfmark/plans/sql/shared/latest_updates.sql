SELECT *
FROM listing_updates
WHERE book_name IS NOT NULL AND author IS NOT NULL AND observed_at IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY book_name, author ORDER BY observed_at DESC, update_id DESC) = 1
