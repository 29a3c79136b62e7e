SELECT (row_number() OVER (ORDER BY round(mean_rating, 9) DESC NULLS LAST, author))::INT AS position, *
FROM author_mean_rating
QUALIFY position <= 10
