SELECT query_id, rank, neighbour AS book_name, score
FROM title_queries
JOIN title_neighbours n ON n.book_name = title_pattern
