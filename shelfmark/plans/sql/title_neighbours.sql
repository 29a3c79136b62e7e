WITH lengths AS (SELECT book_name, sqrt(sum(rating * rating)) AS length FROM rating_matrix GROUP BY book_name),
dots AS (
    SELECT a.book_name AS one, b.book_name AS other, sum(a.rating * b.rating) AS dot
    FROM rating_matrix a JOIN rating_matrix b USING (author)
    GROUP BY ALL
),
scores AS (
    SELECT a.book_name, b.book_name AS neighbour, coalesce(dot / nullif(a.length * b.length, 0), 0) AS score
    FROM lengths a
    JOIN lengths b ON true
    LEFT JOIN dots ON one = a.book_name AND other = b.book_name
)
SELECT book_name, (row_number() OVER (PARTITION BY book_name ORDER BY round(score, 9) DESC, neighbour))::INT AS rank,
       neighbour, score
FROM scores
QUALIFY rank <= 5
