import pytest
from pyspark.sql import functions as F

from shelfmark.operators import joins
from shelfmark.settings import HOT_KEY_ROWS
from tests.comparison import assert_same_rows


def make_skewed_table(spark, num_rows: int, id_col: str = "row_id"):
    """Build a DataFrame where half the rows share one join key and some keys are null."""
    return spark.range(num_rows).selectExpr(
        f"id AS {id_col}", "IF(id % 2 = 0, 0, nullif(id % 23, 7)) AS key"
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_join_matches_plain_join(either_spark, how):
    df = make_skewed_table(either_spark, 400)
    lookup_df = either_spark.range(30).selectExpr("id % 15 AS key", "id AS value")
    assert_same_rows(
        joins.lookup_join(df, lookup_df, ["key"], how), df.join(lookup_df, "key", how)
    )


@pytest.mark.parametrize("how", ["inner", "left"])
def test_partition_preserving_lookup_join_matches_plain_join(either_spark, how):
    df = make_skewed_table(either_spark, 400).repartition("row_id")
    lookup_df = either_spark.range(15).toDF("key")
    assert_same_rows(
        joins.lookup_join_preserving_partitions(df, lookup_df, ["key"], how),
        df.join(lookup_df, "key", how),
    )


def test_lookup_join_broadcasts_only_below_size_threshold(spark, spark_at_scale):
    def get_join_plan(session) -> str:
        joined_df = joins.lookup_join(
            make_skewed_table(session, 400), session.range(9).toDF("key"), ["key"]
        )
        return joined_df._jdf.queryExecution().executedPlan().toString()

    assert "SortMergeJoin" not in get_join_plan(spark)
    assert "SortMergeJoin" in get_join_plan(spark_at_scale)


@pytest.mark.parametrize("nulls_match", [False, True])
def test_salted_join_matches_plain_join(either_spark, nulls_match):
    left = make_skewed_table(either_spark, 200, "a")
    right = make_skewed_table(either_spark, 120, "b")
    condition = left.key.eqNullSafe(right.key) if nulls_match else left.key == right.key
    joined_df = joins.salted_join(left, right, ["key"], "a", "b", nulls_match)
    assert_same_rows(
        joined_df.select("a", "b"), left.join(right, condition).select("a", "b")
    )


def test_salting_bounds_tile_size_for_hot_keys(spark):
    for salted_df in joins.salt_join_sides(
        make_skewed_table(spark, 60_000, "a"),
        make_skewed_table(spark, 20_000, "b"),
        ["key"],
        "a",
        "b",
    ):
        max_tile_rows = (
            salted_df.groupBy("key", *joins.TILE_COLUMNS)
            .count()
            .agg(F.max("count"))
            .first()[0]
        )
        assert max_tile_rows <= 2 * HOT_KEY_ROWS.of(spark)


def test_join_catalog_rows_handles_extreme_duplicate_and_unmatched_ids(either_spark):
    ids = [-(2**63), 5, 2**63 - 1]
    catalog_df = either_spark.createDataFrame(
        [(row_id, str(row_id)) for row_id in ids], "row_id long, name string"
    )
    requested_df = either_spark.createDataFrame(
        [(ids[0],), (ids[2],), (ids[2],), (6,), (None,)], "row_id long"
    )
    assert_same_rows(
        joins.join_catalog_rows(catalog_df, requested_df),
        [(i, str(i)) for i in (ids[0], ids[2], ids[2])],
    )
