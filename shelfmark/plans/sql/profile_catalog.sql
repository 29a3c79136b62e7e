WITH filled AS (
    SELECT 'catalog_base' AS table_name, *
    FROM (UNPIVOT (SELECT count(COLUMNS(*)) FROM catalog_base) ON COLUMNS(* EXCLUDE row_id))
    UNION ALL
    SELECT 'catalog_detail', *
    FROM (UNPIVOT (SELECT count(COLUMNS(*)) FROM catalog_detail) ON COLUMNS(* EXCLUDE row_id))
    UNION ALL
    SELECT 'books', *
    FROM (UNPIVOT (SELECT count(COLUMNS(*)) FROM books) ON COLUMNS(* EXCLUDE row_id))
)
SELECT f.table_name, c.column_name,
       (row_number() OVER (PARTITION BY f.table_name ORDER BY ordinal_position))::INT AS position,
       (count(*) OVER (PARTITION BY f.table_name))::INT AS n_columns,
       row_id AS n_rows, row_id - value AS n_null
FROM filled f
JOIN information_schema.columns c ON c.table_name = f.table_name AND c.column_name = f.name
