WITH cells AS (
    SELECT row_id, 'rating' AS name, rating AS value FROM books
    UNION ALL SELECT row_id, 'number_of_reviews_x', number_of_reviews_x FROM books
    UNION ALL SELECT row_id, 'price_x', price_x FROM books
),
names AS (SELECT unnest(['rating', 'number_of_reviews_x', 'price_x']) AS name),
complete AS (
    SELECT a.name AS col_a, b.name AS col_b, a.value AS x, b.value AS y
    FROM cells a JOIN cells b USING (row_id)
    WHERE a.value IS NOT NULL AND b.value IS NOT NULL
)
SELECT col_a, col_b, count(x) AS n, if(count(DISTINCT x) > 1 AND count(DISTINCT y) > 1, corr(x, y), NULL) AS corr
FROM (SELECT a.name AS col_a, b.name AS col_b FROM names a, names b)
LEFT JOIN complete USING (col_a, col_b)
GROUP BY col_a, col_b
