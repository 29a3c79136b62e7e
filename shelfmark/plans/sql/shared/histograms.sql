-- One histogram per dashboard setting, and one of all books under a null filter_id.
WITH rated AS (
    SELECT filter_id, rating FROM filter_catalog
    UNION ALL
    SELECT NULL, rating FROM books WHERE rating IS NOT NULL
),
summary AS (
    SELECT filter_id, count(*) AS n, min(rating) AS low, max(rating) - min(rating) AS r,
           quantile_cont(rating, 0.75) - quantile_cont(rating, 0.25) AS iqr
    FROM rated
    GROUP BY filter_id
),
layout AS (
    SELECT *, least(greatest(2 * iqr / cbrt(n), r / (2 * sqrt(n))), r / (log2(n) + 1)) AS w,
           if(r = 0, 1, ceil(round(r / w, 9)))::INT AS k
    FROM summary
),
counts AS (
    SELECT l.filter_id, if(r = 0, 0, least(floor(round(k * (rating - low) / r, 9)), k - 1)) AS bin,
           count(*) AS n_books
    FROM rated JOIN layout l ON l.filter_id IS NOT DISTINCT FROM rated.filter_id
    GROUP BY ALL
)
SELECT b.filter_id, b.bin::INT AS bin, round(low + b.bin * r / k, 9) AS lower_edge,
       round(low + (b.bin + 1) * r / k, 9) AS upper_edge, coalesce(n_books, 0) AS n_books
FROM (SELECT *, unnest(range(k)) AS bin FROM layout) b
LEFT JOIN counts c ON c.filter_id IS NOT DISTINCT FROM b.filter_id AND c.bin = b.bin
