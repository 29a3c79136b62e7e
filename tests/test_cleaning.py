import pytest
from pyspark.sql import functions as F

from shelfmark.operators import cleaning, features, quality
from shelfmark.sources.schemas import SchemaError
from tests import shop
from tests.comparison import assert_same_rows
from tests.shop import make_listing


def feeds(spark, base_rows: list[dict], detail_rows: list[dict]):
    return shop.frame(spark, "catalog_base", base_rows), shop.frame(
        spark, "catalog_detail", detail_rows
    )


def test_swapped_ratings_deduplicate_to_earliest_pair(spark):
    feed_dfs = feeds(
        spark,
        [make_listing(0, 4.0), make_listing(1, 5.0)],
        [make_listing(0, 4.0), make_listing(1, 5.0)],
    )
    assert cleaning.merge_catalogs(*feed_dfs).count() == 4
    cleaned = cleaning.clean_catalog(*feed_dfs).select(*cleaning.PAIR_IDS, "rating")
    assert_same_rows(cleaned, [(0, 0, 4.0), (0, 1, 4.5), (1, 1, 5.0)])


def test_null_join_keys_match_in_merge_but_are_dropped_by_cleaning(spark):
    feed_dfs = feeds(
        spark,
        [make_listing(0, author=None)],
        [make_listing(0, author=None), make_listing(1, author="")],
    )
    assert (
        cleaning.merge_catalogs(*feed_dfs).count(),
        cleaning.clean_catalog(*feed_dfs).count(),
    ) == (1, 0)


def test_null_descriptions_are_filled_after_deduplication(spark):
    feed_dfs = feeds(
        spark,
        [make_listing(0)],
        [make_listing(0), make_listing(1, description="No description")],
    )
    assert_same_rows(
        cleaning.clean_catalog(*feed_dfs).select("description"),
        [("No description",)] * 2,
    )


def test_cleaning_and_feature_engineering_preserve_padded_and_extra_columns(spark):
    base, detail = feeds(spark, [make_listing(0)], [make_listing(0), make_listing(1)])
    base = base.withColumnRenamed("author", " author ").withColumn("shop.id", F.lit(7))
    detail = detail.withColumns({"shop.id": F.lit(8), "read by": F.col("row_id")})
    engineered = features.engineer_features(
        cleaning.with_row_ids(cleaning.clean_catalog(base, detail))
    )
    assert_same_rows(
        engineered.select("row_id", "author", "`shop.id_x`", "`shop.id_y`", "read by"),
        [(0, "A", 7, 8, 0), (1, "A", 7, 8, 1)],
    )


def test_schema_error_names_missing_column(spark):
    base, detail = feeds(spark, [], [])
    with pytest.raises(SchemaError, match="detail feed lacks.*'description'"):
        cleaning.clean_catalog(base, detail.drop("description"))
    with pytest.raises(SchemaError, match="number_of_reviews_x"):
        features.engineer_features(detail)


def make_listing_copies(spark, table_name: str, num_rows: int, **values):
    """Return ``num_rows`` copies of a listing. ``values`` maps columns to SQL expressions that may use ``row_id``."""
    copies = shop.frame(spark, table_name, [make_listing(0)]).withColumn(
        "row_id", F.expr(f"explode(sequence(1L, {num_rows}))")
    )
    return copies.withColumns(
        {column: F.expr(expression) for column, expression in values.items()}
    )


def test_cleaning_avoids_join_explosion_on_duplicates(spark):
    feed_dfs = make_listing_copies(spark, "catalog_base", 200_000), make_listing_copies(
        spark, "catalog_detail", 200_000
    )
    assert_same_rows(
        cleaning.clean_catalog(*feed_dfs).select(*cleaning.PAIR_IDS), [(1, 1)]
    )


def test_audit_counts_null_key_pairs_without_materializing_them(spark):
    overrides = {"author": "CAST(NULL AS string)", "number_of_reviews": "row_id"}
    feed_dfs = make_listing_copies(
        spark, "catalog_base", 50_000, **overrides
    ), make_listing_copies(spark, "catalog_detail", 60_000, **overrides)
    assert_same_rows(
        quality.cleaning_audit(*feed_dfs),
        [(50_000, 60_000, 3 * 10**9, 0, 3 * 10**9, 0, 0, 0)],
    )
