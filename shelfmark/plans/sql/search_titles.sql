SELECT query_id, row_id, book_name, author
FROM title_patterns, books
WHERE is_valid AND regexp_matches(book_name, if(is_valid, pattern, ''), 'i')
