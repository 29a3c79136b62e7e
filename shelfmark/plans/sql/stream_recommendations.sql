SELECT request_id, coalesce(rank, 0) AS rank, query_id, row_id, book_name, author, rating
FROM (SELECT DISTINCT request_id, query_id FROM app_requests)
LEFT JOIN recommend_hybrid USING (query_id)
