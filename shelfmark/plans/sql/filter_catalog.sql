SELECT filter_id, row_id, book_name, author, rating, b.genre
FROM engineer_features b
JOIN dashboard_filters f ON rating >= min_rating AND f.genre IN ('All', b.genre)
