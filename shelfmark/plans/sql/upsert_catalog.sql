SELECT *, 'kept' AS status FROM books ANTI JOIN clean_catalog USING (book_name, author)
UNION ALL BY NAME
SELECT (SELECT coalesce(max(row_id), -1) FROM books)
           + row_number() OVER (ORDER BY base_row_id, detail_row_id) AS row_id,
       * EXCLUDE (base_row_id, detail_row_id),
       if(EXISTS (SELECT 1 FROM books b WHERE b.book_name = c.book_name AND b.author = c.author),
          'replaced', 'inserted') AS status
FROM clean_catalog c
