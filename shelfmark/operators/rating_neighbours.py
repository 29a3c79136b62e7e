"""Exact nearest neighbours among the rows or the columns of the rating matrix.

An *item* (e.g. a title) is a vector over *features* (its authors). Items with identical vectors share a single
query, the *seed*, and only the first few of them are kept as candidates.

Among items that share only high-frequency features with a seed, only the top scorers can qualify (see
``dot_products``); among those that share none, only the first by name. Ratings can be negative, so the number of
candidates needed is not known in advance. Both candidate lists are scanned to a given depth, and *upper bounds*
represent the best possible scores of the remainder. A seed is resolved once its top results contain no bound;
the few unresolved seeds are retried at a greater depth.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfmark.functions.scores import ranking_order
from shelfmark.operators.dot_products import SparseVectors
from shelfmark.operators.joins import lookup_join
from shelfmark.operators.ordering import (
    add_row_numbers,
    union_by_name,
    top_per_group,
    top_rows,
)
from shelfmark.sources.staging import checkpoint, stage

# Normalised weights are rounded at this scale so that values differing only by floating-point error compare equal.
_WEIGHT_SCALE = "1e14"

_DEPTH_GROWTH_FACTOR = 16
_MAX_TOP_ROWS = 10_000


def cosine_knn(
    matrix: DataFrame,
    item_col: str,
    feature_col: str,
    n: int = 5,
    wanted: DataFrame | None = None,
) -> DataFrame:
    """Return each item's ``n`` nearest neighbours as ``rank``, ``neighbour`` and ``score``.

    If ``wanted`` is given, only those items are queried. Every item is a candidate, including the item itself
    and items that share no features with it. Ties are broken by name.
    """
    entries = checkpoint(
        matrix.selectExpr(f"{item_col} AS item", f"{feature_col} AS feature", "rating")
    )
    queries = checkpoint(_compute_item_norms_and_hashes(entries))
    items = stage(top_per_group(queries, ["vector_id"], ["item"], n, "twin"))
    weight_sql = f"rint(try_divide(rating, length) * {_WEIGHT_SCALE}) / {_WEIGHT_SCALE} AS weight"
    weights = lookup_join(entries, items, ["item"], spread_by=["feature"]).selectExpr(
        "item", "feature", weight_sql
    )
    vectors = SparseVectors(checkpoint(weights.filter("weight <> 0")))

    seeds = items.narrowed(
        lambda df: df.filter("twin = 1").selectExpr("vector_id", "item AS seed")
    )
    if wanted is not None:
        queries = lookup_join(
            queries,
            wanted.selectExpr(f"{item_col} AS item").distinct(),
            ["item"],
            "left_semi",
            ["item"],
        )
        seeds = stage(seeds.frame.join(queries, "vector_id", "left_semi"))

    pending, resolved, depth = seeds, [], n + 2
    while not resolved or pending.rows:
        ranked = checkpoint(
            _top_neighbours_at_depth(
                vectors,
                items.frame.select("item"),
                pending.frame.select("seed"),
                n,
                depth,
            )
        )
        resolved.append(
            ranked.filter("NOT is_open").selectExpr(
                "seed", "rank", "item AS neighbour", "score"
            )
        )
        pending = stage(ranked.filter("is_open AND rank = 1").select("seed"))
        depth = depth * _DEPTH_GROWTH_FACTOR

    query_seeds = lookup_join(queries, seeds, ["vector_id"], spread_by=["item"])
    neighbours = lookup_join(
        query_seeds, union_by_name(resolved), ["seed"], spread_by=["item"]
    )
    return neighbours.selectExpr(f"item AS {item_col}", "rank", "neighbour", "score")


def _compute_item_norms_and_hashes(entries: DataFrame) -> DataFrame:
    """Compute each item's L2 norm (``length``) and a 128-bit hash of its vector (``vector_id``)."""

    def build_hash_sql(value_sql: str) -> str:
        hash_parts = (
            f"bit_xor(IF(rating = 0, 0, xxhash64({salt}, feature, {value_sql})))"
            for salt in (1, 2)
        )
        return f"concat_ws(':', {', '.join(f'hex({part})' for part in hash_parts)})"

    return entries.groupBy("item").agg(
        F.expr("sqrt(sum(rating * rating)) AS length"),
        # With a single non-zero feature, normalisation preserves only the sign of the rating.
        F.expr(
            f"IF(count_if(rating <> 0) = 1, {build_hash_sql('sign(rating)')}, {build_hash_sql('rating')}) AS vector_id"
        ),
    )


def _top_neighbours_at_depth(
    vectors: SparseVectors, items: DataFrame, seeds: DataFrame, n: int, depth: int
) -> DataFrame:
    """Return each seed's top ``n`` candidates. ``is_open`` flags seeds whose results contain an upper bound."""
    if depth < _MAX_TOP_ROWS:
        first_items = stage(top_rows(items, ["item"], depth + 1, "rank"))
    else:
        first_items = stage(
            add_row_numbers(items, ["item"], "rank", start=1).frame.filter(
                f"rank <= {depth + 1}"
            )
        )
    seed_ranks = seeds.selectExpr(
        "seed", f"explode(sequence(1, {first_items.rows})) AS rank", "0D AS score"
    )
    candidates_by_name = lookup_join(
        seed_ranks, first_items, ["rank"], spread_by=["seed"]
    )
    candidates = candidates_by_name.unionByName(
        vectors.best_by_profile(seeds, depth + 1)
    )

    scored = vectors.scores(seeds, candidates.filter(f"rank <= {depth}")).withColumn(
        "is_bound", F.lit(False)
    )
    upper_bounds = candidates.filter(f"rank > {depth}").selectExpr(
        "seed", "item", "score", "true AS is_bound"
    )
    top_n = top_per_group(
        scored.union(upper_bounds), ["seed"], [*ranking_order("item"), "is_bound"], n
    )
    return top_n.withColumn(
        "is_open", F.max("is_bound").over(Window.partitionBy("seed"))
    )
