SELECT row_id, term, n * idf / sqrt(sum(pow(n * idf, 2)) OVER (PARTITION BY row_id)) AS weight
FROM term_counts
JOIN inverse_document_frequency USING (term)
