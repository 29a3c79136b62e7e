SELECT row_id, book_name, author, rating, cluster
FROM books
JOIN assign_clusters USING (row_id)
QUALIFY cluster = arg_min(cluster, row_id) FILTER (book_name ILIKE '%ring%') OVER ()
