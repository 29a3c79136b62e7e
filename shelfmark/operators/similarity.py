"""Cosine similarity from long-form weights, for a moderate number of seeds.

Scores are rows of ``seed_row_id``, ``row_id`` and ``score``; pairs with no shared terms are omitted.
For the neighbours of every book at once, see ``shelfmark.operators.neighbours``.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfmark.functions.scores import ranking_order
from shelfmark.operators.joins import join_catalog_rows, lookup_join, salted_join
from shelfmark.operators.ordering import top_per_group
from shelfmark.sources.staging import Staged, stage


def compute_cosine_scores(
    seed_weights: DataFrame, weights: DataFrame, term_col: str = "term"
) -> DataFrame:
    """Compute cosine similarity between two sets of L2-normalised weights by joining on shared terms."""
    seeds = stage(
        seed_weights.selectExpr(
            "row_id AS seed_row_id", term_col, "weight AS seed_weight"
        )
    )
    if seeds.fits_broadcast:
        joined = lookup_join(weights, seeds, [term_col])
    else:
        joined = salted_join(weights, seeds.frame, [term_col], "row_id", "seed_row_id")
    return joined.groupBy("seed_row_id", "row_id").agg(
        F.expr("sum(seed_weight * weight) AS score")
    )


def get_seed_weights(weights: DataFrame, seeds: Staged) -> DataFrame:
    return join_catalog_rows(
        weights,
        seeds.narrowed(lambda df: df.selectExpr("seed_row_id AS row_id").distinct()),
    )


def top_matches(scores: DataFrame, n: int) -> DataFrame:
    return top_per_group(scores, ["seed_row_id"], ranking_order(), n)


def top_similar(
    scores: DataFrame, catalog: DataFrame, seeds: DataFrame, n: int
) -> DataFrame:
    """Return each seed's ``n`` most similar books after skipping the top match, breaking ties by table order.

    The skipped match is usually the seed; if the seed has an earlier duplicate, that is skipped and the seed
    is returned. Short lists are padded with zero-score books, which needs at most the first ``n + 1`` rows.
    """
    first_ids = (
        catalog.select("row_id")
        .orderBy("row_id")
        .limit(n + 1)
        .selectExpr("collect_list(row_id)")
    )
    padding = seeds.select("seed_row_id", first_ids.scalar().alias("ids")).selectExpr(
        "seed_row_id", "explode(ids) AS row_id", "0D AS score"
    )
    candidates = (
        top_matches(scores, n + 1)
        .drop("rank")
        .unionByName(padding)
        .repartition("seed_row_id")
        .groupBy("seed_row_id", "row_id")
        .agg(F.max("score").alias("score"))
    )
    ranked = top_matches(candidates, n + 1).filter("rank > 1")
    return ranked.selectExpr("seed_row_id", "rank - 1 AS rank", "row_id", "score")
