"""Tests for physical plan properties that results on small datasets cannot reveal."""

import re

import pytest

from shelfmark.plans import evaluation, exploration, recommendation


def get_executed_plan(df) -> str:
    """Execute the DataFrame and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, small_dir):
    plan = get_executed_plan(exploration.price_vs_rating(spark, small_dir))
    assert "PushedFilters: [IsNotNull(price_x), IsNotNull(rating)]" in plan
    assert "ReadSchema: struct<row_id:bigint,price_x:double,rating:double>" in plan


def test_train_test_split_does_not_shuffle(spark, small_dir):
    assert "Exchange" not in get_executed_plan(
        evaluation.split_train_test(spark, small_dir)
    )


def test_top_n_applies_partial_limit_before_shuffle(spark, small_dir):
    plan = get_executed_plan(exploration.popular_by_genre(spark, small_dir))
    assert re.search(r"Exchange.*WindowGroupLimit[^\n]*Partial", plan, re.S)


def test_recommended_book_lookup_uses_predicate_pushdown(spark, small_dir):
    assert re.search(
        r"PushedFilters: \[[^\n]*In\(row_id",
        get_executed_plan(recommendation.recommend_content(spark, small_dir)),
    )


@pytest.mark.parametrize(
    "job",
    [exploration.genre_counts, exploration.genre_options, exploration.title_options],
)
def test_row_numbering_avoids_single_partition_exchange(spark, small_dir, job):
    assert "SinglePartition" not in get_executed_plan(job(spark, small_dir))
