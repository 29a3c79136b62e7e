SELECT update_id, book_name, author, observed_at, if(is_gem, 'entered', 'left') AS change
FROM (
    SELECT DISTINCT update_id, book_name, author, observed_at,
           (NOT withdrawn AND rating > 4.5 AND number_of_reviews < 500) IS TRUE AS is_gem
    FROM listing_updates
    WHERE book_name IS NOT NULL AND author IS NOT NULL AND observed_at IS NOT NULL
)
QUALIFY is_gem <> lag(is_gem, 1, false) OVER (PARTITION BY book_name, author ORDER BY observed_at, update_id)
