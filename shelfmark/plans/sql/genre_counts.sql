SELECT genre, count(*) AS n_books, row_number() OVER (ORDER BY count(*) DESC, genre) AS rank,
       count(*) OVER () AS n_genres
FROM (SELECT if(ranks_and_genre IS NULL, 'Unknown', split_part(ranks_and_genre, ',', 1)) AS genre FROM books)
GROUP BY genre
