SELECT row_id, term, count(*) AS n
FROM (
    SELECT row_id, unnest(regexp_extract_all(
        lower(regexp_replace(replace(combined_features, 'İ', 'i̇'), '(\p{L})Σ(\P{L}|$)', '\1ς\2', 'g')),
        '[\p{L}\p{N}_]{2,}'
    )) AS term
    FROM new_listings
)
WHERE term NOT IN (SELECT word FROM stop_words)
GROUP BY row_id, term
