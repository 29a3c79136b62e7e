SELECT filter_id, row_number() OVER (PARTITION BY filter_id ORDER BY min(row_id)) AS position,
       book_name, min(row_id) AS first_row_id
FROM filter_catalog
GROUP BY filter_id, book_name
