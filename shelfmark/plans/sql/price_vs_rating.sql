SELECT row_id, price_x, rating FROM books WHERE price_x IS NOT NULL AND rating IS NOT NULL
