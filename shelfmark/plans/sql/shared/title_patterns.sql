SELECT query_id, pattern, TRY(regexp_matches('', pattern)) IS NOT NULL AS is_valid
FROM (SELECT query_id, if(is_literal, regexp_escape(title_pattern), title_pattern) AS pattern FROM title_queries)
