SELECT row_id, book_name, author, coalesce(split_part(ranks_and_genre, ',', 1), '') AS genre,
       genre || ' ' || author || ' ' || coalesce(description, 'No description') AS combined_features
FROM catalog_detail
WHERE book_name IS NOT NULL AND author IS NOT NULL
