"""Hilbert curve sharding, which enables file skipping for filters on any of several columns.

Sorting by one column clusters only that column. Here each dimension is bucketed into roughly equal-frequency cells,
the rows are sorted by their cell's Hilbert index, and the sorted rows are split into shards. The curve preserves
locality, so each shard has a compact bounding box and a narrow min/max range in every dimension.
"""

from bisect import bisect_right
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfmark.functions.columns import quoted
from shelfmark.operators.joins import lookup_join
from shelfmark.operators.ordering import add_row_numbers, running_total

BITS = 8
_MAX_BITS = 16


def hilbert_shards(
    df: DataFrame,
    dimensions: Sequence[str],
    n_shards: int,
    weight: str | None = None,
    then_by: Sequence[str] = ("doc_id",),
    bits: int = BITS,
) -> DataFrame:
    """Add ``curve_index``, ``shard`` (0 to ``n_shards`` - 1) and ``slot`` (0-based row number within the shard).

    Shard row counts differ by at most one. If ``weight`` names a size column, each shard's total size is instead
    within one row of the mean; a size that is null or below 1 counts as 1. Dimensions may be numbers, strings,
    dates or times, and get up to ``2 ** bits`` cells each. Nulls sort first and NaN is treated as null.

    Rows in the same cell are ordered by ``then_by`` and may be split across shards, so a cell can be any size.
    Duplicate rows get consecutive slots. ``df`` is read more than once: checkpoint it if it is expensive to compute.
    """
    if (
        n_shards < 1
        or not dimensions
        or not 0 < bits <= min(_MAX_BITS, 63 // len(dimensions))
    ):
        raise ValueError(
            f"give at least one shard and dimension, 1 to {_MAX_BITS} bits for each and 63 in all"
        )

    point = F.struct(
        *(
            _coordinate(df, name).alias(f"axis{axis}")
            for axis, name in enumerate(dimensions)
        )
    )
    size = (
        F.greatest(F.col(quoted(weight)).cast("long"), F.lit(1)) if weight else F.lit(1)
    )
    points = df.select(
        F.struct("*").alias("row"), point.alias("point"), size.alias("size")
    )
    indexed = points.select(
        "row",
        "size",
        _curve_index(_cell_lower_bounds(points, bits), bits).alias("curve_index"),
    )
    ranked = add_row_numbers(
        indexed, ["curve_index", *(F.col("row")[name] for name in then_by)], "position"
    )
    sharded = (
        _shard_by_size(ranked.frame, n_shards)
        if weight
        else _shard_by_count(ranked.frame, ranked.rows, n_shards)
    )

    added = ["curve_index", "shard", "slot"]
    return sharded.select(
        *(
            F.col("row")[name].alias(name)
            for name in df.columns
            if name.lower() not in added
        ),
        *added,
    )


def shard_bounds(sharded: DataFrame, dimensions: Sequence[str]) -> DataFrame:
    """Return per-shard pruning statistics: ``n_rows`` and each dimension's ``min``, ``max`` and ``nulls``."""
    bounds = (
        F.expr(
            f"named_struct('min', min({name}), 'max', max({name}), 'nulls', count_if({name} IS NULL)) AS {name}"
        )
        for name in map(quoted, dimensions)
    )
    return sharded.groupBy("shard").agg(F.count("*").alias("n_rows"), *bounds)


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write a new Parquet dataset partitioned by shard. Multiple tasks write a large shard, each in curve order."""
    sharded.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )


def hilbert_index(cells: np.ndarray, bits: int) -> np.ndarray:
    """Compute the Hilbert index of each cell, given as a column of a (dimensions, n) array.

    Uses the transform from Skilling, "Programming the Hilbert curve" (2004).
    """
    axes = cells.astype(np.int64)
    for level in range(bits - 1, 0, -1):
        low_mask = (1 << level) - 1
        for axis in axes:
            is_bit_set = (axis >> level) & 1 == 1
            swap_mask = np.where(is_bit_set, 0, (axes[0] ^ axis) & low_mask)
            axes[0] ^= np.where(is_bit_set, low_mask, swap_mask)
            axis ^= swap_mask

    # The interleaved bits form the Gray code of the index.
    index = np.zeros(axes.shape[1], np.int64)
    for level in range(bits - 1, -1, -1):
        for axis in axes:
            index = (index << 1) | ((index ^ (axis >> level)) & 1)
    return index


def _coordinate(df: DataFrame, name: str) -> Column:
    value = F.col(quoted(name))
    is_float = df.select(value).dtypes[0][1] in ("float", "double")
    return F.when(~F.isnan(value), value) if is_float else value


def _cell_lower_bounds(points: DataFrame, bits: int) -> list[tuple[list, list[int]]]:
    """Return the lower bounds and ids of the non-empty cells on each axis, computed from exact ranks.

    Equal values are pre-aggregated before the shuffle, and at most ``2 ** bits`` values per axis are collected.
    """
    names = points.schema["point"].dataType.names
    axis_exprs = [
        f"IF(axis = {axis}, point.{name}, NULL) AS {name}"
        for axis, name in enumerate(names)
    ]
    values = points.selectExpr(
        "point", f"explode(sequence(0, {len(names) - 1})) AS axis"
    )
    counts = values.groupBy(
        "axis", F.expr(f"struct({', '.join(axis_exprs)}) AS value")
    ).agg(F.count("*").alias("rows"))
    ranked = running_total(counts, ["axis"], "value", "rows", "reached")
    total = ranked.agg(F.max("reached")).scalar()
    lower_bounds = (
        ranked.filter(" OR ".join(f"value.{name} IS NOT NULL" for name in names))
        .withColumn(
            "cell",
            F.floor((F.col("reached") - F.col("rows") / 2) / total * (1 << bits)),
        )
        .groupBy("axis", "cell")
        .agg(F.min("value").alias("value"))
    )
    bounds_by_axis = [([], []) for _ in names]
    for row in lower_bounds.toArrow().sort_by("cell").to_pylist():
        axis_bounds, axis_cells = bounds_by_axis[row["axis"]]
        axis_bounds.append(row["value"][names[row["axis"]]])
        axis_cells.append(row["cell"])
    return bounds_by_axis


def _curve_index(bounds_by_axis: list[tuple[list, list[int]]], bits: int) -> Column:
    def quantise(values: pa.Array, lower_bounds: list, cells: list[int]) -> np.ndarray:
        encoded = values.dictionary_encode(null_encoding="encode")
        distinct = encoded.dictionary.to_pylist()
        cell_ids = [
            0 if value is None else cells[bisect_right(lower_bounds, value) - 1]
            for value in distinct
        ]
        return np.array(cell_ids)[encoded.indices.to_numpy()]

    def compute_index(points: pa.Array) -> pa.Array:
        cells = [
            quantise(values, *axis)
            for values, axis in zip(points.flatten(), bounds_by_axis)
        ]
        return pa.array(hilbert_index(np.stack(cells), bits))

    return F.arrow_udf(compute_index, "long")("point")


def _shard_by_count(ordered: DataFrame, n_rows: int, n_shards: int) -> DataFrame:
    sharded = ordered.withColumn(
        "shard", F.expr(f"CAST(position * {n_shards} div {max(n_rows, 1)} AS int)")
    )
    return sharded.withColumn(
        "slot",
        F.expr(f"position - (shard * {n_rows}L + {n_shards - 1}) div {n_shards}"),
    )


def _shard_by_size(ordered: DataFrame, n_shards: int) -> DataFrame:
    """Split by cumulative size, assigning each row to the shard that contains its midpoint."""
    total = ordered.agg(F.sum("size")).first()[0] or 1
    shard = F.expr(
        f"CAST(CAST(2 * reached - size AS decimal(28, 0)) * {n_shards} div {2 * total} AS int)"
    )
    cumulative = running_total(
        ordered.withColumn("whole", F.lit(0)), ["whole"], "position", "size", "reached"
    )
    sharded = cumulative.withColumn("shard", shard)
    shard_offsets = sharded.groupBy("shard").agg(
        F.min("position").alias("first_position")
    )
    with_offsets = lookup_join(
        sharded, shard_offsets, ["shard"], spread_by=["position"]
    )
    return with_offsets.withColumn("slot", F.expr("position - first_position"))
