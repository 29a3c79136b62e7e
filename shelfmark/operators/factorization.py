"""Fit biases and latent factors to a rating matrix using alternating least squares (ALS).

A matrix has rows of ``rater``, ``title`` and ``rating``. Raters are users, or authors used as a proxy; keys can be
strings or numbers.

MLlib's ALS keeps all of a rater's ratings in one task, requires 32-bit ids and has no bias terms. Here each side's
ratings are packed into blocks once, and each iteration sends a block only the factors it needs. For a rater with too
many ratings for one block, the normal equations are built with a distributed aggregation.
"""

import math
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfmark.functions.books import HIGHEST_RATING, LOWEST_RATING
from shelfmark.functions.scores import SCORE_TOLERANCE, ranking_order
from shelfmark.operators.blocks import hash_block_id, pack_blocks, unpack
from shelfmark.operators.joins import (
    BlockGrid,
    group_round_robin,
    lookup_join,
    get_parallelism,
)
from shelfmark.operators.kernels.rows import quantise_scores
from shelfmark.operators.ordering import add_row_numbers, union_by_name, top_per_group
from shelfmark.settings import BLOCK_BYTES
from shelfmark.sources.staging import Staged, checkpoint, stage
from shelfmark.sources.tables import create_literal_table

FIRST_SHELF_ROWS = 4096
TILE_ROWS = 131_072

_CELL_BYTES = 16
_CELLS_PER_BATCH = 50_000
_RATERS_PER_BATCH = 256
_TITLES_PER_BATCH = 2048
_SOLUTION_SCHEMA = "bias double, factors array<double>, penalty double, error double"
_FACTOR_NORM_SQL = (
    "sqrt(aggregate(factors, 0D, (total, value) -> total + value * value))"
)


@dataclass(frozen=True)
class FactorModel:
    """A model that predicts a rating as ``mean`` plus each side's ``bias`` plus the dot product of their ``factors``."""

    mean: float
    raters: Staged
    titles: Staged


def factorize(
    matrix: DataFrame,
    rank: int = 6,
    factor_reg: float = 2.0,
    bias_reg: float = 10.0,
    tolerance: float = 0.02,
    max_iterations: int = 15,
    seed: int = 42,
) -> FactorModel:
    """Fit the observed ratings, stopping when the relative improvement in regularised loss falls below ``tolerance``.

    Regularisation does not scale with a row's rating count, so a row with few ratings stays near the mean: its bias
    is shrunk as if it had ``bias_reg`` extra ratings at the mean. A row with at most ``rank`` ratings is
    underdetermined, so it gets only a bias. Out-of-range ratings are clipped to the rating scale.
    """
    ratings = matrix.select(
        "rater", "title", _clip_rating(F.col("rating")).alias("rating")
    )
    mean, n_cells = ratings.selectExpr("coalesce(avg(rating), 0D)", "count(*)").first()
    cells = ratings.select("rater", "title", (F.col("rating") - mean).alias("residual"))
    init_factors_sql = f"transform(sequence(1, {rank}), i -> xxhash64({seed}, i, rater) / pow(2, 65)) AS factors"
    raters = stage(
        cells.select("rater")
        .distinct()
        .selectExpr("rater", "0D AS bias", init_factors_sql)
    )
    penalties = [bias_reg, *[factor_reg] * rank]
    loss = math.inf
    title_side = _AlsSide(cells, n_cells, "title", "rater")
    rater_side = _AlsSide(cells, n_cells, "rater", "title")
    for _ in range(max_iterations):
        titles = stage(title_side.solve(raters, penalties))
        raters = stage(rater_side.solve(titles, penalties))
        loss_terms = raters.frame.select("error").union(titles.frame.select("penalty"))
        previous_loss = loss
        loss = loss_terms.agg(F.sum("error")).first()[0] or 0.0
        if loss >= (1 - tolerance) * previous_loss:
            break
    return FactorModel(
        mean,
        *(
            side.narrowed(lambda df: df.drop("error", "penalty"))
            for side in (raters, titles)
        ),
    )


class _AlsSide:
    """Matrix cells partitioned for repeatedly solving the ``side`` factors with the ``other`` factors held fixed."""

    def __init__(self, cells: DataFrame, n_cells: int, side: str, other: str):
        spark = cells.sparkSession
        block_capacity = max(BLOCK_BYTES.of(spark) // _CELL_BYTES, 1)
        self._side = side
        self._other = other
        self._schema = f"{side} {dict(cells.dtypes)[side]}, {_SOLUTION_SCHEMA}"
        self._blocks = max(
            math.ceil(n_cells / block_capacity), spark.sparkContext.defaultParallelism
        )
        self._of_prolific = None
        if n_cells > block_capacity:
            keyed = cells.withColumn("key", F.xxhash64(side))
            hot_keys = stage(
                keyed.groupBy("key")
                .count()
                .filter(f"count > {block_capacity}")
                .select("key")
            )
            if hot_keys.rows:
                self._of_prolific = checkpoint(
                    lookup_join(keyed, hot_keys, ["key"], "left_semi", [other]).drop(
                        "key"
                    )
                )
                cells = lookup_join(
                    keyed, hot_keys, ["key"], "left_anti", [other]
                ).drop("key")
        block_id = hash_block_id(side, self._blocks)
        self._packed = pack_blocks(
            cells, block_id, min(self._blocks, get_parallelism(spark)), [side, other]
        )
        self._routes = checkpoint(
            cells.repartition(other)
            .groupBy(other)
            .agg(F.collect_set(block_id).alias("blocks"))
        )

    def solve(self, fixed: Staged, penalties: list[float]) -> DataFrame:
        """Return each row's ``bias``, ``factors``, L2 ``penalty`` and ``error`` (squared error plus that penalty)."""
        side, other = self._side, self._other

        def solve_packed_block(block: pa.Table) -> pa.Table:
            return _solve_block(
                unpack(block["packed"].drop_null()[0]), side, other, block, penalties
            )

        routed = fixed.frame.join(self._routes, other).selectExpr(
            other, "bias", "factors", "explode(blocks) AS block"
        )
        solved = group_round_robin(
            union_by_name([routed, self._packed]), "block", self._blocks
        ).applyInArrow(solve_packed_block, self._schema)
        if self._of_prolific is None:
            return solved
        return solved.unionByName(
            _solve_by_aggregation(self._of_prolific, side, other, fixed, penalties)
        )


def _solve_block(
    cells: pa.Table, side: str, other: str, block: pa.Table, penalties: list[float]
) -> pa.Table:
    """Solve each ``side`` key using the fixed factors in ``block``. ``cells`` must be sorted by ``side``."""
    fixed = block.select([other, "bias", "factors"]).filter(block["bias"].is_valid())
    biases = fixed["bias"].to_numpy()
    factors = (
        pc.list_flatten(fixed["factors"])
        .to_numpy()
        .reshape(len(fixed), len(penalties) - 1)
    )
    fixed_idx = pc.index_in(cells[other], fixed[other].combine_chunks())
    cells = cells.filter(fixed_idx.is_valid())
    fixed_idx = fixed_idx.drop_null().to_numpy()
    keys = cells[side].combine_chunks().dictionary_encode("encode")
    residuals = cells["residual"].to_numpy()
    offsets = np.searchsorted(
        keys.indices.to_numpy(), np.arange(len(keys.dictionary) + 1)
    )
    split_points = np.flatnonzero(np.diff(offsets[:-1] // _CELLS_PER_BATCH)) + 1
    results = []
    for start, stop in pairwise([0, *split_points.tolist(), len(keys.dictionary)]):
        batch, key_starts = (
            slice(offsets[start], offsets[stop]),
            offsets[start:stop] - offsets[start],
        )
        y = residuals[batch] - biases[fixed_idx[batch]]
        inputs = np.vstack([np.ones(len(y)), factors[fixed_idx[batch]].T])
        gram_upper = [
            np.add.reduceat(inputs[i] * inputs[j], key_starts)
            for i, j in zip(*np.triu_indices(len(inputs)))
        ]
        rhs = np.add.reduceat(inputs * y, key_starts, axis=1)
        sum_squares = np.add.reduceat(y**2, key_starts)
        solutions = _solve_normal_equations(
            np.stack(gram_upper, axis=1), rhs.T, sum_squares, penalties
        )
        results.append(pa.table({side: keys.dictionary[start:stop]} | solutions))
    return pa.concat_tables(results)


def _solve_by_aggregation(
    cells: DataFrame, side: str, other: str, fixed: Staged, penalties: list[float]
) -> DataFrame:
    inputs = ["1D", *(f"factors[{i}]" for i in range(len(penalties) - 1))]
    gram_sql = ", ".join(
        f"sum({inputs[i]} * {inputs[j]})" for i, j in zip(*np.triu_indices(len(inputs)))
    )
    rhs_sql = ", ".join(f"sum({value} * (residual - bias))" for value in inputs)

    def solve_batches(batches):
        for batch in batches:
            gram_upper, rhs = (
                batch[name].flatten().to_numpy().reshape(len(batch), -1)
                for name in ("gram", "target")
            )
            solutions = _solve_normal_equations(
                gram_upper, rhs, batch["squares"].to_numpy(), penalties
            )
            yield pa.record_batch({side: batch[side]} | solutions)

    aggregations = (
        f"array({gram_sql}) AS gram",
        f"array({rhs_sql}) AS target",
        "sum(pow(residual - bias, 2)) AS squares",
    )
    return (
        lookup_join(cells, fixed, [other], spread_by=[side])
        .groupBy(side)
        .agg(*map(F.expr, aggregations))
        .mapInArrow(
            solve_batches, f"{side} {dict(cells.dtypes)[side]}, {_SOLUTION_SCHEMA}"
        )
    )


def _solve_normal_equations(
    gram_upper: np.ndarray,
    rhs: np.ndarray,
    sum_squares: np.ndarray,
    penalties: list[float],
) -> dict:
    """Solve one set of normal equations per row, given the upper triangle of its Gram matrix."""
    size = len(penalties)
    rows, columns = np.triu_indices(size)
    grams = np.empty((len(gram_upper), size, size))
    grams[:, rows, columns] = grams[:, columns, rows] = gram_upper
    is_free_param = (grams[:, :1, 0] >= size) | (np.arange(size) == 0)
    grams = grams * is_free_param[:, None] * is_free_param[:, :, None]
    rhs = rhs * is_free_param
    coefs = np.linalg.solve(grams + np.diag(penalties), rhs[..., None])[..., 0]
    return {
        "bias": coefs[:, 0],
        "factors": pa.FixedSizeListArray.from_arrays(
            coefs[:, 1:].ravel(), size - 1
        ).cast(pa.list_(pa.float64())),
        "penalty": coefs**2 @ penalties,
        "error": sum_squares - (coefs * rhs).sum(axis=1),
    }


def predict_ratings(model: FactorModel, pairs: DataFrame) -> DataFrame:
    """Add a ``prediction`` to rows of ``rater`` and ``title``. Unknown raters and titles have zero bias and factors."""
    raters = model.raters.narrowed(lambda df: df.toDF("rater", "_leniency", "_taste"))
    titles = model.titles.narrowed(lambda df: df.toDF("title", "_merit", "_traits"))
    joined = lookup_join(
        lookup_join(pairs, raters, ["rater"], "left", ["title"]),
        titles,
        ["title"],
        "left",
        ["rater"],
    )
    score_terms = (
        "_leniency",
        "_merit",
        "aggregate(zip_with(_taste, _traits, (a, b) -> a * b), 0D, (a, b) -> a + b)",
    )
    score = F.expr(" + ".join(f"coalesce({term}, 0)" for term in score_terms))
    return joined.withColumn("prediction", _clip_rating(score + model.mean)).drop(
        "_leniency", "_taste", "_merit", "_traits"
    )


def recommend_unrated(model: FactorModel, matrix: DataFrame, n: int = 5) -> DataFrame:
    """Return each rater's exact top ``n`` titles by predicted rating, excluding titles they have already rated.

    A dot product is at most the product of the two norms (Cauchy-Schwarz). Titles are scored in batches, in descending
    order of their score upper bound, and a rater is pruned once no remaining title can enter their top ``n``.
    """
    max_rater_norm = model.raters.frame.selectExpr(
        f"coalesce(max({_FACTOR_NORM_SQL}), 0)"
    ).first()[0]
    title_bound = F.expr(f"round(bias + {max_rater_norm!r}D * {_FACTOR_NORM_SQL}, 12)")
    titles = add_row_numbers(
        model.titles.frame.withColumn("promise", title_bound),
        [F.desc("promise"), "title"],
        "place",
    )
    positions = titles.narrowed(lambda df: df.select("title", "place"))
    rated_pairs = lookup_join(
        matrix.select("rater", "title"), positions, ["title"], spread_by=["rater"]
    ).drop("title")

    top_n = create_literal_table(
        matrix.sparkSession, [], f"{_score_schema(matrix)}, rank int"
    )
    pending = model.raters.narrowed(lambda df: df.withColumn("floor", F.lit(-math.inf)))
    start = 0
    n_cores = matrix.sparkSession.sparkContext.defaultParallelism
    while pending.rows:
        stop = min(start + max(8 * start, FIRST_SHELF_ROWS), titles.rows)
        in_batch = f"place >= {start} AND place < {stop}"
        title_blocks = max(math.ceil((stop - start) / TILE_ROWS), 1)
        min_rater_blocks = min(
            math.ceil(n_cores / title_blocks),
            math.ceil(pending.rows / _RATERS_PER_BATCH),
        )
        grid = BlockGrid(
            max(math.ceil(pending.rows / TILE_ROWS), min_rater_blocks), title_blocks
        )
        scores = _top_titles_per_tile(
            pending.frame,
            titles.frame.filter(in_batch),
            rated_pairs.filter(in_batch),
            grid,
            n,
        )
        top_n = checkpoint(
            top_per_group(
                top_n.drop("rank").unionByName(scores),
                ["rater"],
                ranking_order("place"),
                n,
            )
        )
        if stop == titles.rows:
            break
        remaining_max = (
            titles.frame.filter(f"place >= {stop}")
            .selectExpr("max(promise)", "max(bias)", f"max({_FACTOR_NORM_SQL})")
            .first()
        )
        rater_bound = F.least(
            F.lit(remaining_max[0]),
            remaining_max[1] + remaining_max[2] * F.expr(_FACTOR_NORM_SQL),
        )
        thresholds = top_n.filter(f"rank = {n}").selectExpr(
            "rater", f"score - {SCORE_TOLERANCE} AS floor"
        )
        with_thresholds = (
            pending.frame.drop("floor")
            .join(thresholds, "rater", "left")
            .fillna(-math.inf, "floor")
        )
        pending = stage(with_thresholds.filter(rater_bound > F.col("floor")))
        start = stop

    recommendations = lookup_join(
        top_n, positions, ["place"], spread_by=["rater"]
    ).join(model.raters.frame, "rater")
    prediction = _clip_rating(F.col("score") + F.col("bias") + model.mean)
    return recommendations.select(
        "rater", "rank", "title", prediction.alias("predicted_rating")
    )


def _top_titles_per_tile(
    raters: DataFrame,
    titles: DataFrame,
    rated_pairs: DataFrame,
    grid: BlockGrid,
    n: int,
) -> DataFrame:
    """Return each rater's top titles per tile that score above their ``floor``. Scores exclude the rater's bias."""

    def score_tile(tile: pa.Table) -> pa.Table:
        tile_raters, tile_titles, tile_rated = (
            tile.filter(pc.field("kind") == kind) for kind in ("rater", "title", "own")
        )
        if not (len(tile_raters) and len(tile_titles)):
            return (
                tile.select(["rater", "place", "bias"])
                .rename_columns({"bias": "score"})
                .slice(0, 0)
            )
        return _top_titles(tile_raters, tile_titles.sort_by("place"), tile_rated, n)

    tile_inputs = [
        raters.selectExpr(
            "'rater' AS kind",
            "rater",
            "factors",
            "floor",
            f"{grid.of_left('rater')} AS tile",
        ),
        titles.selectExpr(
            "'title' AS kind",
            "place",
            "bias",
            "factors",
            f"{grid.of_right('place')} AS tile",
        ),
        rated_pairs.selectExpr(
            "'own' AS kind",
            "rater",
            "place",
            f"{grid.of_pair('rater', 'place')} AS tile",
        ),
    ]
    return grid.each_tile(union_by_name(tile_inputs)).applyInArrow(
        score_tile, _score_schema(raters)
    )


def _top_titles(
    raters: pa.Table, titles: pa.Table, rated_pairs: pa.Table, n: int
) -> pa.Table:
    """Find each rater's top ``n`` titles batch by batch, skipping raters whose results a batch cannot improve."""
    rater_factors, title_factors = (
        pc.list_flatten(table["factors"]).to_numpy().reshape(len(table), -1)
        for table in (raters, titles)
    )
    biases = titles["bias"].to_numpy()
    min_scores = raters["floor"].to_numpy()
    rater_norms = np.linalg.norm(rater_factors, axis=1)
    rated_pairs = rated_pairs.filter(pc.is_in(rated_pairs["rater"], raters["rater"]))
    pair_raters = pc.index_in(rated_pairs["rater"], raters["rater"]).to_numpy()
    order = np.argsort(pair_raters)
    pair_raters = pair_raters[order]
    pair_titles = pc.index_in(rated_pairs["place"], titles["place"]).to_numpy()[order]
    top_idx = np.zeros((len(raters), n), int)
    top_scores = np.full((len(raters), n), -np.inf)

    for start in range(0, len(titles), _TITLES_PER_BATCH):
        title_batch = slice(start, start + _TITLES_PER_BATCH)
        thresholds = np.maximum(min_scores, top_scores[:, -1] - SCORE_TOLERANCE)
        can_improve = (
            biases[title_batch].max()
            + rater_norms * np.linalg.norm(title_factors[title_batch], axis=1).max()
            > thresholds
        )
        in_batch = (
            (pair_titles >= start)
            & (pair_titles < title_batch.stop)
            & can_improve[pair_raters]
        )
        masked_raters = pair_raters[in_batch]
        masked_titles = pair_titles[in_batch] - start
        active_raters = np.flatnonzero(can_improve)
        for offset in range(0, len(active_raters), _RATERS_PER_BATCH):
            rater_batch = active_raters[offset : offset + _RATERS_PER_BATCH]
            scores = (
                rater_factors[rater_batch] @ title_factors[title_batch].T
                + biases[title_batch]
            )
            masked_range = slice(
                *np.searchsorted(masked_raters, [rater_batch[0], rater_batch[-1] + 1])
            )
            scores[
                np.searchsorted(rater_batch, masked_raters[masked_range]),
                masked_titles[masked_range],
            ] = -np.inf
            has_candidate = scores.max(axis=1) > thresholds[rater_batch]
            rater_batch = rater_batch[has_candidate]
            rows = np.arange(has_candidate.sum())
            scores = np.hstack([top_scores[rater_batch], scores[has_candidate]])
            previous_idx = top_idx[rater_batch]
            rounded = quantise_scores(scores)
            for rank in range(n):
                best = rounded.argmax(axis=1)
                top_idx[rater_batch, rank] = np.where(
                    best < n, previous_idx[rows, best % n], start + best - n
                )
                top_scores[rater_batch, rank] = scores[rows, best]
                rounded[rows, best] = scores[rows, best] = -np.inf

    valid_idx = np.nonzero(top_scores > min_scores[:, None])
    columns = (
        raters["rater"].take(valid_idx[0]),
        titles["place"].take(top_idx[valid_idx]),
        top_scores[valid_idx],
    )
    return pa.table(columns, ["rater", "place", "score"])


def _score_schema(raters: DataFrame) -> str:
    return f"rater {dict(raters.dtypes)['rater']}, place bigint, score double"


def _clip_rating(rating: Column) -> Column:
    return F.least(F.greatest(rating, F.lit(LOWEST_RATING)), F.lit(HIGHEST_RATING))
