SELECT * REPLACE (coalesce(description, 'No description') AS description)
FROM distinct_pairs
WHERE book_name IS NOT NULL AND author IS NOT NULL
