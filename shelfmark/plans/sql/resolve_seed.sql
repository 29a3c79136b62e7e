SELECT query_id,
       CASE WHEN pattern IS NULL THEN 'no_pattern' WHEN NOT is_valid THEN 'invalid'
            WHEN row_id IS NULL THEN 'no_match' ELSE 'found' END AS status,
       row_id, book_name, author
FROM title_patterns
LEFT JOIN search_titles USING (query_id)
QUALIFY row_number() OVER (PARTITION BY query_id ORDER BY row_id) = 1
