SELECT query_id, leg, place, books.*
FROM (
    SELECT query_id, 'content' AS leg, rank AS place, row_id FROM recommend_content WHERE rank <= 5
    UNION ALL
    SELECT query_id, 'cluster', 5 + rank, row_id FROM recommend_cluster
)
JOIN books USING (row_id)
