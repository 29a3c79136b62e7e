SELECT book_name, author, count(DISTINCT base_row_id) AS n_base, count(DISTINCT detail_row_id) AS n_detail,
       count(*) AS n_pairs, max(abs(rating_x - rating_y)) AS rating_gap, max(abs(price_x - price_y)) AS price_gap
FROM merge_catalogs
WHERE book_name IS NOT NULL AND author IS NOT NULL
GROUP BY book_name, author
HAVING n_pairs > 1 OR rating_gap > 0 OR price_gap > 0
