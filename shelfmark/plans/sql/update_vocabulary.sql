SELECT term, count(*) FILTER (is_stored) AS old_doc_freq, count(*) AS doc_freq,
       ln((1 + (SELECT count(*) FROM books) + (SELECT count(*) FROM new_listings)) / (1 + count(*))) + 1 AS idf
FROM (SELECT term, true AS is_stored FROM term_counts UNION ALL SELECT term, false FROM listing_term_counts)
GROUP BY term
