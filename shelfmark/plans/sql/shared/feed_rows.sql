SELECT 'base' AS feed, row_id, book_name, author, rating, number_of_reviews, price FROM catalog_base
UNION ALL
SELECT 'detail', row_id, book_name, author, rating, number_of_reviews, price FROM catalog_detail
