SELECT method, count(DISTINCT query_id) AS n_queries, count(row_id) AS n_listed,
       count(*) FILTER (rating >= 4) AS n_relevant, count(DISTINCT row_id) AS n_books,
       n_relevant / greatest(n_listed, 1) AS "precision"
FROM (VALUES ('content'), ('cluster'), ('hybrid')) methods(method)
LEFT JOIN (
    SELECT 'content' AS method, query_id, row_id, rating FROM recommend_content WHERE rank <= 5
    UNION ALL SELECT 'cluster', query_id, row_id, rating FROM recommend_cluster WHERE rank <= 5
    UNION ALL SELECT 'hybrid', query_id, row_id, rating FROM recommend_hybrid
) USING (method)
GROUP BY method
