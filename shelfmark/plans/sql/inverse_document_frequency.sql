SELECT term, count(*) AS doc_freq, ln((1 + (SELECT count(*) FROM books)) / (1 + count(*))) + 1 AS idf
FROM term_counts
GROUP BY term
