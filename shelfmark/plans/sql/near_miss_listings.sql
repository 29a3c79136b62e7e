WITH loose AS (
    SELECT feed, row_id, regexp_replace(lower(book_name), '[\p{P}\p{Z}\p{Cc}]', '', 'g') AS title,
           regexp_replace(lower(author), '[\p{P}\p{Z}\p{Cc}]', '', 'g') AS writer
    FROM feed_rows
)
SELECT u.feed, u.row_id, book_name, author, min(other.row_id) AS partner_row_id
FROM unmatched_listings u
JOIN loose own ON own.feed = u.feed AND own.row_id = u.row_id
JOIN loose other ON other.feed <> own.feed AND other.title = own.title AND other.writer = own.writer
GROUP BY ALL
