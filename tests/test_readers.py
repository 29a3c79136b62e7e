import math
import random

from shelfmark.operators import factorization
from shelfmark.settings import BLOCK_BYTES, BROADCAST_TABLE_BYTES
from shelfmark.sources.staging import stage
from tests.comparison import assert_same_rows, collect_rows
from tests.traffic import measure_shuffle_bytes


def make_sparse_ratings(spark, num_ratings: int, rater_expr: str):
    columns = (
        f"{rater_expr} AS rater",
        f"pmod(xxhash64(id), {num_ratings // 10}) AS title",
        "1D + pmod(hash(id), 5) AS rating",
    )
    return spark.range(num_ratings, numPartitions=8).selectExpr(*columns)


def test_factorization_bounds_shuffle_bytes_per_rating(spark):
    session = spark.newSession()
    session.conf.set(BROADCAST_TABLE_BYTES.key, "1000")
    ratings_df = make_sparse_ratings(session, 40_000, "id % 1000")
    assert (
        measure_shuffle_bytes(
            spark, lambda: factorization.factorize(ratings_df, max_iterations=2)
        )
        < 200 * 40_000
    )


def test_factors_are_unchanged_when_skewed_rater_exceeds_block_size(spark):
    def fit_rater_factors(session):
        ratings_df = make_sparse_ratings(
            session, 600, "IF(id % 2 = 0, -1, nullif(id % 30, 1))"
        )
        return factorization.factorize(
            ratings_df, max_iterations=2
        ).raters.frame.selectExpr("rater", "bias", "factors[0]")

    small_block_session = spark.newSession()
    small_block_session.conf.set(BLOCK_BYTES.key, "1600")
    assert_same_rows(fit_rater_factors(small_block_session), fit_rater_factors(spark))


def test_recommend_unrated_bounds_shuffle_when_no_titles_can_be_pruned(spark):
    size, actual_rows = 20_000, []
    angle_expr = f"id * {2 * math.pi / size}D"
    unit_circle_df = spark.range(size).selectExpr(
        "id", "0D AS bias", f"array(cos({angle_expr}), sin({angle_expr})) AS factors"
    )
    model = factorization.FactorModel(
        3.0,
        *(
            stage(unit_circle_df.withColumnRenamed("id", key))
            for key in ("rater", "title")
        ),
    )
    rated_df = spark.range(size).selectExpr("id AS rater", "id AS title")
    shuffle_bytes = measure_shuffle_bytes(
        spark,
        lambda: actual_rows.extend(
            collect_rows(factorization.recommend_unrated(model, rated_df, 6))
        ),
    )
    expected_pairs = {
        (rater, (rater + offset) % size)
        for rater in range(size)
        for offset in (-3, -2, -1, 1, 2, 3)
    }
    assert {(rater, title) for rater, _, title, _ in actual_rows} == expected_pairs
    assert shuffle_bytes < 800 * size
