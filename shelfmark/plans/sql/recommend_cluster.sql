SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY b.row_id))::INT AS rank,
       b.row_id, b.book_name, b.author, b.rating, own.cluster, count(*) OVER (PARTITION BY query_id) AS cluster_size
FROM resolve_seed s
JOIN assign_clusters own ON own.row_id = s.row_id
JOIN assign_clusters other ON other.cluster = own.cluster
JOIN books b ON b.row_id = other.row_id
QUALIFY rank <= 10
