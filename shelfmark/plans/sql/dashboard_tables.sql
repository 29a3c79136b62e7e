SELECT filter_id, 'histogram' AS panel, bin + 1 AS position, NULL::VARCHAR AS label, NULL::VARCHAR AS author,
       lower_edge AS value, n_books AS n
FROM histograms
WHERE filter_id IS NOT NULL
UNION ALL
SELECT filter_id, 'top_genres', (row_number() OVER (PARTITION BY filter_id ORDER BY count(*) DESC, genre))::INT AS p,
       genre, NULL, NULL, count(*)
FROM filter_catalog
GROUP BY filter_id, genre
QUALIFY p <= 10
UNION ALL
SELECT filter_id, 'top_books', (row_number() OVER (PARTITION BY filter_id ORDER BY rating DESC, row_id))::INT AS p,
       book_name, author, rating, NULL
FROM filter_catalog
QUALIFY p <= 5
UNION ALL
SELECT filter_id, 'gems', (row_number() OVER (PARTITION BY filter_id ORDER BY row_id))::INT,
       book_name, author, rating, NULL
FROM hidden_gems, dashboard_filters
WHERE shown
