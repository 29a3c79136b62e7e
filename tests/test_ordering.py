import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from shelfmark.operators import ordering
from shelfmark.sources.tables import create_literal_table
from tests.comparison import assert_same_rows


@pytest.fixture
def rows(spark):
    """Build a DataFrame that stays split across range partitions, with one group spanning most of them."""
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", "7")
    return session.range(500).selectExpr(
        "id", "IF(id % 3 = 0, id % 5, 2) AS team", "xxhash64(id) AS value"
    )


def test_row_numbers_are_consecutive_across_partitions(rows):
    numbered = ordering.add_row_numbers(
        rows, [F.desc("team"), "value"], "place", start=10
    )
    expected_df = rows.select(
        F.row_number().over(Window.orderBy(F.desc("team"), "value")) + 9, "id"
    )
    assert numbered.rows == 500
    assert_same_rows(numbered.frame.select("place", "id"), expected_df)


def test_group_row_numbers_start_at_one(rows):
    numbered_df = ordering.add_group_row_numbers(rows, ["team"], ["value"], "place")
    expected_df = rows.select(
        F.row_number().over(Window.partitionBy("team").orderBy("value")), "id"
    )
    assert_same_rows(numbered_df.select("place", "id"), expected_df)


def test_running_totals_accumulate_across_partitions(rows):
    totals_df = ordering.running_total(rows, ["team"], "value", "id", "so_far")
    expected_df = rows.select(
        "id", F.sum("id").over(Window.partitionBy("team").orderBy("value"))
    )
    assert_same_rows(totals_df.select("id", "so_far"), expected_df)


@pytest.mark.parametrize("n", [0, 3, 1000])
def test_top_rows_are_numbered_in_order(rows, n):
    top_df = ordering.top_rows(rows, [F.desc("id")], n)
    assert_same_rows(
        top_df.select("position", "id"), [(i + 1, 499 - i) for i in range(min(n, 500))]
    )


def test_merge_ranked_lists_keeps_first_occurrence_and_null_fills_missing_columns(
    spark,
):
    first_df = create_literal_table(
        spark,
        [(1, 1, "a"), (1, 2, "a"), (1, 3, None)],
        "query int, rank int, name string",
    )
    second_df = create_literal_table(
        spark,
        [(1, 1, None, 0), (1, 2, "b", 0), (1, 3, "c", 0)],
        "query int, rank int, name string, extra int",
    )
    merged_df = ordering.merge_ranked_lists(
        {"first": first_df, "second": second_df}, ["query"], ["name"], 3
    )
    assert_same_rows(
        merged_df.select("rank", "name", "leg", "extra"),
        [(1, "a", "first", None), (2, None, "first", None), (3, "b", "second", 0)],
    )
