SELECT (SELECT count(*) FROM catalog_base) AS n_base,
       (SELECT count(*) FROM catalog_detail) AS n_detail,
       (SELECT count(*) FROM merge_catalogs) AS n_merged,
       (SELECT count(*) FROM merge_catalogs) - count(*) AS n_repeats,
       count(*) FILTER (NOT keyed) AS n_keyless,
       count(*) FILTER (keyed) AS n_clean,
       count(*) FILTER (keyed AND description IS NULL) AS n_filled,
       count(*) FILTER (keyed AND rating IS NULL) AS n_unrated
FROM (SELECT *, book_name IS NOT NULL AND author IS NOT NULL AS keyed FROM distinct_pairs)
