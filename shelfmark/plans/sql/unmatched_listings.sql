SELECT feed, row_id, book_name, author, if(book_name IS NULL OR author IS NULL, 'no_key', 'no_partner') AS reason
FROM feed_rows r
WHERE NOT EXISTS (
    SELECT 1 FROM feed_rows o WHERE o.feed <> r.feed AND o.book_name = r.book_name AND o.author = r.author
)
