WITH numbered AS (
    SELECT *, row_number() OVER (ORDER BY base_row_id, detail_row_id) AS id,
           coalesce(split_part(ranks_and_genre, ',', 1), '') || ' ' || author || ' ' || description AS text
    FROM clean_catalog
),
counts AS (
    SELECT id, term, count(*) AS n
    FROM (
        SELECT id, unnest(regexp_extract_all(
            lower(regexp_replace(replace(text, 'İ', 'i̇'), '(\p{L})Σ(\P{L}|$)', '\1ς\2', 'g')), '[\p{L}\p{N}_]{2,}'
        )) AS term
        FROM numbered
    )
    WHERE term NOT IN (SELECT word FROM stop_words)
    GROUP BY id, term
),
raw AS (
    SELECT id, term, n * (ln((1 + (SELECT count(*) FROM numbered)) / (1 + count(*) OVER (PARTITION BY term))) + 1) AS w
    FROM counts
),
unit AS (SELECT id, term, w / sqrt(sum(w * w) OVER (PARTITION BY id)) AS w FROM raw),
seed AS (SELECT id FROM numbered WHERE regexp_matches(book_name, 'ring', 'i') ORDER BY id LIMIT 1),
scores AS (
    SELECT b.id, sum(a.w * b.w) AS cosine
    FROM seed JOIN unit a USING (id) JOIN unit b USING (term)
    GROUP BY b.id
)
SELECT (row_number() OVER (ORDER BY round(coalesce(cosine, 0), 9) DESC, id) - 1)::INT AS rank,
       base_row_id, detail_row_id, book_name, author, rating, coalesce(cosine, 0) AS score
FROM numbered
LEFT JOIN scores USING (id)
WHERE EXISTS (SELECT 1 FROM seed)
QUALIFY rank BETWEEN 1 AND 5
