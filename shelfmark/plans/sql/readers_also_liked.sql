WITH likes AS (
    SELECT *, count(*) OVER (PARTITION BY row_id) AS n_likes FROM clean_reader_ratings WHERE rating >= 4
), together AS (
    SELECT a.row_id AS seed_row_id, b.row_id, b.book_name, b.author, a.n_likes AS seed_likes, b.n_likes,
           count(*) AS n_both
    FROM likes a
    JOIN likes b ON a.reader_id = b.reader_id AND a.row_id <> b.row_id
    GROUP BY ALL
)
SELECT seed_row_id, (row_number() OVER (PARTITION BY seed_row_id ORDER BY n_both DESC, row_id))::INT AS rank,
       row_id, book_name, author, n_both, n_both / seed_likes AS confidence,
       n_both / seed_likes * (SELECT count(DISTINCT reader_id) FROM likes) / n_likes AS lift
FROM together
WHERE n_both >= 2
QUALIFY rank <= 5
