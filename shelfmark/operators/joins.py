"""Skew-aware joins that keep tasks balanced when one key holds a large share of the rows.

Hot keys are detected from a sample, which affects only partitioning, never the join result. Sampling and
salting use a deterministic hash of row values, so a task retried after an executor is lost sends its
rows to the same partitions.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F

from shelfmark.settings import HOT_KEY_ROWS
from shelfmark.sources.staging import Staged, checkpoint, stage

TILE_COLUMNS = ["_left_slice", "_right_slice"]

# In a lookup join, a key is hot only if it holds more than 1 / _MAX_SKEWED_KEYS of the rows. This bounds the
# number of hot keys, and therefore their broadcast size (16 MB), regardless of table size.
_MAX_SKEWED_KEYS = 1_000_000
_MAX_COUNTED_SKEWED_KEYS = 200_000
_MAX_LOOKUP_SLICES = 10_000

_SAMPLED_ROWS_PER_SLICE = 20
_MAX_FILTER_IDS = 2000


def lookup_join(
    df: DataFrame,
    lookup: DataFrame | Staged,
    on: Sequence[str],
    how: str = "inner",
    spread_by: Sequence[str] = ("row_id",),
) -> DataFrame:
    """Join ``df`` to a lookup table with few rows per key (inner, left, left_semi or left_anti).

    The lookup table is measured and broadcast if it is small enough. Otherwise both sides are shuffled, and
    hot keys are salted by the ``spread_by`` columns to distribute their rows across tasks.
    """
    lookup = stage(lookup)
    if lookup.fits_broadcast:
        return df.join(F.broadcast(lookup.frame), list(on), how)

    hot_keys = _find_skewed_keys(df, on, spread_by)

    def add_salt(side: DataFrame, salt: Column) -> DataFrame:
        with_salt_counts = side.withColumn("_key", F.xxhash64(*on)).join(
            hot_keys, "_key", "left"
        )
        return with_salt_counts.withColumn("_slice", salt).drop("_key", "_slices")

    salted = add_salt(df, _hash_salt(spread_by, "_slices"))
    return salted.join(
        add_salt(lookup.frame, _explode_salts("_slices")), [*on, "_slice"], how
    ).drop("_slice")


def lookup_join_preserving_partitions(
    df: DataFrame,
    lookup: DataFrame | Staged,
    on: Sequence[str],
    how: str = "inner",
    partition_col: str = "row_id",
    load: str | None = None,
) -> DataFrame:
    """Run a ``lookup_join`` on heavily skewed keys, such as words in text, preserving the partitioning of ``df``.

    If the lookup table is too large to broadcast, its hot-key rows are still broadcast. Only rows with other keys
    are shuffled for the join and then repartitioned back. If ``load`` names a lookup column holding each key's
    row count, hot keys are read from it instead of being sampled from ``df``.
    """
    lookup = stage(lookup)
    if lookup.fits_broadcast:
        return lookup_join(df, lookup, on, how)

    if load:
        above_threshold = lookup.frame.filter(
            F.col(load) > HOT_KEY_ROWS.of(df.sparkSession)
        )
        most_frequent = above_threshold.orderBy(F.desc(load), *on).limit(
            _MAX_COUNTED_SKEWED_KEYS
        )
        hot_keys = F.broadcast(
            checkpoint(most_frequent.select(F.xxhash64(*on).alias("_key")))
        )
    else:
        hot_keys = _find_skewed_keys(df, on, [partition_col])

    def filter_keys(side: DataFrame, is_hot: bool) -> DataFrame:
        return side.join(
            hot_keys,
            F.xxhash64(*on) == F.col("_key"),
            "left_semi" if is_hot else "left_anti",
        )

    hot_joined = lookup_join(
        filter_keys(df, is_hot=True),
        filter_keys(lookup.frame, is_hot=True),
        on,
        how,
        [partition_col],
    )
    cold_joined = filter_keys(df, is_hot=False).join(lookup.frame, list(on), how)
    return hot_joined.unionByName(cold_joined.repartition(partition_col))


def join_catalog_rows(catalog: DataFrame, requested: DataFrame | Staged) -> DataFrame:
    """Inner join ``requested`` to ``catalog`` on ``row_id``.

    A small set of ids is also pushed down as a filter, so the scan skips most of the table.
    """
    requested = stage(requested)
    if requested.rows <= _MAX_FILTER_IDS:
        ids = {
            row_id
            for (row_id,) in requested.frame.select("row_id").collect()
            if row_id is not None
        }
        catalog = catalog.filter(
            f"row_id IN ({', '.join(f'{row_id}L' for row_id in sorted(ids)) or 'NULL'})"
        )
    return lookup_join(catalog, requested, ["row_id"])


def find_hot_keys(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    left_id: str,
    right_id: str,
    bucket_scale: int = 1,
) -> Staged:
    """Find the keys that need more than one salt bucket on either side, with each side's bucket count.

    A bucket holds ``bucket_scale`` times ``HOT_KEY_ROWS`` distinct ids.
    """

    def sample_keys(side: DataFrame, id_col: str, is_left: bool) -> DataFrame:
        columns = {
            "_hot_key": F.xxhash64(*on),
            "id": F.xxhash64(id_col),
            "is_left": F.lit(is_left),
        }
        return _sample_rows(side, [id_col], bucket_scale).select(
            "_share", *(value.alias(name) for name, value in columns.items())
        )

    return stage(
        sample_keys(left, left_id, True)
        .union(sample_keys(right, right_id, False))
        .distinct()
        .groupBy("_hot_key")
        .agg(
            F.expr("greatest(ceil(sum(IF(is_left, _share, 0))), 1) AS _left_slices"),
            F.expr("greatest(ceil(sum(IF(is_left, 0, _share))), 1) AS _right_slices"),
        )
        .filter("_left_slices > 1 OR _right_slices > 1")
    )


def salt_join_sides(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    left_id: str,
    right_id: str,
    hot_keys: Staged | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Add the ``TILE_COLUMNS`` salt columns to both sides of a many-to-many join.

    Each pair of matching rows shares exactly one tile, and no tile holds much more than one salt bucket from
    either side. ``hot_keys`` defaults to the result of ``find_hot_keys`` on the two sides.
    """
    hot_keys = hot_keys or find_hot_keys(left, right, on, left_id, right_id)

    def add_salts(
        side: DataFrame, id_col: str, left_salt: Column, right_salt: Column
    ) -> DataFrame:
        if not hot_keys.rows:
            return side.selectExpr("*", *(f"0L AS {name}" for name in TILE_COLUMNS))
        with_salt_counts = lookup_join(
            side.withColumn("_hot_key", F.xxhash64(*on)),
            hot_keys,
            ["_hot_key"],
            "left",
            [id_col],
        )
        salted = with_salt_counts.withColumn(TILE_COLUMNS[0], left_salt).withColumn(
            TILE_COLUMNS[1], right_salt
        )
        return salted.drop(*hot_keys.frame.columns)

    return (
        add_salts(
            left,
            left_id,
            _hash_salt([left_id], "_left_slices"),
            _explode_salts("_right_slices"),
        ),
        add_salts(
            right,
            right_id,
            _explode_salts("_left_slices"),
            _hash_salt([right_id], "_right_slices"),
        ),
    )


def salted_join(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    left_id: str,
    right_id: str,
    nulls_match: bool = False,
    hot_keys: Staged | None = None,
) -> DataFrame:
    """Run a many-to-many inner join, salting hot keys to distribute their row pairs across tasks."""
    hot_keys = hot_keys or find_hot_keys(left, right, on, left_id, right_id)
    left, right = salt_join_sides(left, right, on, left_id, right_id, hot_keys)
    if nulls_match:
        # Struct equality treats null fields as equal, which makes the join null-safe.
        left, right = (
            side.withColumn("_whole_key", F.struct(*on)) for side in (left, right)
        )
        right, on = right.drop(*on), ["_whole_key"]
    if hot_keys.rows:
        # Repartition explicitly: Spark sizes tasks by their input, which does not reflect the number of output pairs.
        left, right = (
            side.repartition(get_parallelism(side.sparkSession), *on, *TILE_COLUMNS)
            for side in (left, right)
        )
    return left.join(right, [*on, *TILE_COLUMNS]).drop("_whole_key", *TILE_COLUMNS)


def get_parallelism(spark: SparkSession) -> int:
    """Return the larger of the session's shuffle partition count and the cluster's default parallelism."""
    return max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        spark.sparkContext.defaultParallelism,
    )


def group_round_robin(df: DataFrame, group_col: str, n_groups: int) -> GroupedData:
    """Group by a 0-based group id, assigning the ``n_groups`` expensive groups to partitions round-robin."""
    n_partitions = min(n_groups, get_parallelism(df.sparkSession))
    partitioned = df.withColumn(
        "_task", (F.col(group_col) % n_partitions).cast("int")
    ).repartitionById(n_partitions, "_task")
    return partitioned.groupBy("_task", group_col)


@dataclass(frozen=True)
class BlockGrid:
    """Hash-partitions two tables into blocks, with one tile for each pair of left and right blocks.

    Intended for all-pairs searches that output only the top few results. The methods return SQL expressions
    for a row's tile ids.
    """

    left_blocks: int
    right_blocks: int

    def of_pair(self, left_id: str, right_id: str) -> str:
        return self._tile(self._left_block(left_id), self._right_block(right_id))

    def of_left(self, left_id: str) -> str:
        tile_sql = self._tile(self._left_block(left_id), "block")
        return f"explode(transform(sequence(0L, {self.right_blocks - 1}), block -> {tile_sql}))"

    def of_right(self, right_id: str) -> str:
        tile_sql = self._tile("block", self._right_block(right_id))
        return f"explode(transform(sequence(0L, {self.left_blocks - 1}), block -> {tile_sql}))"

    def each_tile(self, df: DataFrame) -> GroupedData:
        return group_round_robin(df, "tile", self.left_blocks * self.right_blocks)

    def _left_block(self, left_id: str) -> str:
        return f"pmod(xxhash64({left_id}), {self.left_blocks})"

    def _right_block(self, right_id: str) -> str:
        return f"pmod(xxhash64({right_id}), {self.right_blocks})"

    def _tile(self, left_block: str, right_block: str) -> str:
        return f"{left_block} * {self.right_blocks} + {right_block}"


def ensure_parallelism(df: DataFrame, partition_col: str = "row_id") -> DataFrame:
    """Repartition a table with fewer input files than cores, so expensive per-row work uses every core."""
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(n_cores, partition_col)
        if 0 < len(df.inputFiles()) < n_cores
        else df
    )


def _sample_rows(
    df: DataFrame, hash_cols: Sequence[str], bucket_scale: int = 1
) -> DataFrame:
    """Sample rows by hash, adding ``_share``, the fraction of a salt bucket that each sampled row represents."""
    rows_per_bucket = bucket_scale * HOT_KEY_ROWS.of(df.sparkSession)
    sample_interval = max(rows_per_bucket // _SAMPLED_ROWS_PER_SLICE, 1)
    sampled = df.filter(
        f"pmod(xxhash64({', '.join(hash_cols)}), {sample_interval}) = 0"
    )
    return sampled.withColumn("_share", F.lit(sample_interval / rows_per_bucket))


def _find_skewed_keys(
    df: DataFrame, on: Sequence[str], spread_by: Sequence[str]
) -> DataFrame:
    key_loads = (
        _sample_rows(df, spread_by)
        .groupBy(F.xxhash64(*on).alias("_key"))
        .agg(F.sum("_share").alias("load"))
    )
    skew_threshold = key_loads.selectExpr(
        f"greatest(sum(load) / {_MAX_SKEWED_KEYS}, 1)"
    ).scalar()
    salt_count = F.least(F.ceil("load"), F.lit(_MAX_LOOKUP_SLICES)).alias("_slices")
    return F.broadcast(
        checkpoint(
            key_loads.filter(F.col("load") > skew_threshold).select("_key", salt_count)
        )
    )


def _hash_salt(hash_cols: Sequence[str], salt_count_col: str) -> Column:
    return F.pmod(F.xxhash64(*hash_cols), F.coalesce(salt_count_col, F.lit(1)))


def _explode_salts(salt_count_col: str) -> Column:
    return F.expr(f"explode(sequence(0L, coalesce({salt_count_col}, 1) - 1))")
