WITH lengths AS (SELECT author, sqrt(sum(rating * rating)) AS length FROM rating_matrix GROUP BY author),
dots AS (
    SELECT a.author AS one, b.author AS other, sum(a.rating * b.rating) AS dot
    FROM rating_matrix a JOIN rating_matrix b USING (book_name)
    GROUP BY ALL
),
scores AS (
    SELECT a.author, b.author AS neighbour, coalesce(dot / nullif(a.length * b.length, 0), 0) AS score
    FROM lengths a
    JOIN lengths b ON true
    LEFT JOIN dots ON one = a.author AND other = b.author
)
SELECT author, (row_number() OVER (PARTITION BY author ORDER BY round(score, 9) DESC, neighbour))::INT AS rank,
       neighbour, score
FROM scores
QUALIFY rank <= 5
