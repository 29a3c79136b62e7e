SELECT (row_number() OVER (ORDER BY row_id))::INT AS position, * EXCLUDE (combined_features, popularity)
FROM engineer_features
QUALIFY position <= 5
