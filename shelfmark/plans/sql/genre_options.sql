SELECT 0::BIGINT AS position, 'All' AS genre, NULL::BIGINT AS first_row_id
UNION ALL
SELECT row_number() OVER (ORDER BY min(row_id)), genre, min(row_id) FROM engineer_features GROUP BY genre
