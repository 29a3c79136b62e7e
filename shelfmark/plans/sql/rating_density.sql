WITH summary AS (
    SELECT count(rating) AS n, min(rating) AS low, max(rating) - min(rating) AS r,
           stddev_samp(rating) * pow(count(rating), -0.2) AS h
    FROM books
    HAVING r > 0
),
curve AS (
    SELECT point, low + point * r / 199 AS place, n * r / (SELECT count(*) FROM rating_histogram) AS area,
           avg(exp(-pow((low + point * r / 199 - rating) / h, 2) / 2) / (h * sqrt(2 * pi()))) AS raw
    FROM books, summary, range(200) points(point)
    GROUP BY point, low, r, n
)
SELECT point::INT AS point, round(place, 9) AS x, if(raw < 1e-12, 0, raw) AS density, density * area AS height
FROM curve
