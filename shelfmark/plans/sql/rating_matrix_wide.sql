WITH chosen AS (
    SELECT DISTINCT book_name FROM rating_matrix WHERE book_name IN (SELECT title_pattern FROM title_queries)
)
SELECT a.author, coalesce(list(coalesce(rating, 0) ORDER BY c.book_name) FILTER (c.book_name IS NOT NULL), []) AS ratings
FROM (SELECT DISTINCT author FROM rating_matrix) a
LEFT JOIN chosen c ON true
LEFT JOIN rating_matrix m ON m.author = a.author AND m.book_name = c.book_name
GROUP BY a.author
