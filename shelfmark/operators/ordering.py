"""Row numbering and ranking without sorting an entire table or group in a single task."""

from collections.abc import Sequence
from functools import reduce
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfmark.functions.columns import quoted
from shelfmark.operators.joins import lookup_join
from shelfmark.sources.staging import Staged, checkpoint, stage
from shelfmark.sources.tables import create_literal_table

SortOrder = Sequence[Column | str]


def union_by_name(dfs: Sequence[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def top_rows(
    df: DataFrame, order_by: SortOrder, n: int, output_col: str = "position"
) -> DataFrame:
    """Return the top ``n`` rows, numbered from 1. Each task emits at most ``n`` rows."""
    top_n = df.orderBy(*order_by).limit(n).coalesce(1).sortWithinPartitions(*order_by)
    return top_n.selectExpr(
        f"CAST(monotonically_increasing_id() + 1 AS int) AS {output_col}", "*"
    )


def top_per_group(
    df: DataFrame,
    group_by: SortOrder,
    order_by: SortOrder,
    n: int,
    output_col: str = "rank",
) -> DataFrame:
    """Return the top ``n`` rows of each group, numbered from 1.

    Spark also applies the limit before the shuffle, so even a skewed group shuffles at most ``n`` rows per task.
    """
    rank = F.row_number().over(Window.partitionBy(*group_by).orderBy(*order_by))
    return df.withColumn(output_col, rank).filter(f"{output_col} <= {n}")


def top_per_group_large_n(
    df: DataFrame, group_by: Sequence[str], order_by: SortOrder, n: int
) -> DataFrame:
    """Like ``top_per_group``, but also scales to an ``n`` above Spark's window group limit threshold."""
    if n <= int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        return top_per_group(df, group_by, order_by, n)
    return add_group_row_numbers(df, group_by, order_by, "rank").filter(f"rank <= {n}")


def add_row_numbers(
    df: DataFrame, order_by: SortOrder, output_col: str, start: int = 0
) -> Staged:
    """Add consecutive global row numbers. ``order_by`` must uniquely identify each row.

    Rows are range-partitioned and sorted, and each partition is offset by the row count of those before it.
    Only one row per partition is collected and broadcast.
    """
    partitioned = stage(
        df.repartitionByRange(*order_by)
        .sortWithinPartitions(*order_by)
        .selectExpr(
            "*",
            "spark_partition_id() AS _range",
            "monotonically_increasing_id() AS _serial",
        )
    )
    partition_stats = sorted(
        partitioned.frame.groupBy("_range")
        .agg(F.count("*"), F.min("_serial"))
        .collect()
    )
    starts = accumulate(
        (row_count for _, row_count, _ in partition_stats), initial=start
    )
    offsets = create_literal_table(
        df.sparkSession,
        [
            (partition_id, first_row - min_id)
            for (partition_id, _, min_id), first_row in zip(partition_stats, starts)
        ],
        "_range int, _shift bigint",
    )
    return partitioned.narrowed(
        lambda rows: rows.join(F.broadcast(offsets), "_range")
        .selectExpr(f"_serial + _shift AS {output_col}", "*")
        .drop("_range", "_serial", "_shift")
    )


def add_group_row_numbers(
    df: DataFrame, group_by: Sequence[str], order_by: SortOrder, output_col: str
) -> DataFrame:
    """Number the rows of each group from 1, without requiring a group to fit in one partition."""
    numbered = add_row_numbers(df, [*group_by, *order_by], output_col).frame
    group_offsets = numbered.groupBy(*group_by).agg(F.min(output_col).alias("_first"))
    joined = lookup_join(numbered, group_offsets, group_by, spread_by=[output_col])
    return joined.withColumn(output_col, F.expr(f"{output_col} - _first + 1")).drop(
        "_first"
    )


def running_total(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: str,
    value_col: str,
    output_col: str,
) -> DataFrame:
    """Add the cumulative sum of ``value_col`` within each group, including the current row."""
    partitioned = checkpoint(
        df.repartitionByRange(*group_by, order_by).withColumn(
            "_range", F.spark_partition_id()
        )
    )
    offset_window = (
        Window.partitionBy(*group_by)
        .orderBy("_range")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = (
        partitioned.groupBy(*group_by, "_range")
        .agg(F.sum(value_col).alias("_carried"))
        .withColumn(
            "_carried", F.coalesce(F.sum("_carried").over(offset_window), F.lit(0))
        )
    )
    running_window = (
        Window.partitionBy(*group_by, "_range")
        .orderBy(order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        lookup_join(partitioned, offsets, [*group_by, "_range"], spread_by=[order_by])
        .withColumn(
            output_col, F.col("_carried") + F.sum(value_col).over(running_window)
        )
        .drop("_range", "_carried")
    )


def merge_ranked_lists(
    ranked_lists: dict[str, DataFrame],
    group_by: Sequence[str],
    dedup_cols: Sequence[str],
    n: int,
) -> DataFrame:
    """Concatenate each group's short ranked lists, deduplicate, and re-rank the first ``n`` entries.

    Of the entries that match on all ``dedup_cols``, the first is kept. The ``leg`` column names an entry's
    source list; include it in ``dedup_cols`` to deduplicate only within each list.
    """
    tagged_lists = [
        ranked.withColumns({"leg": F.lit(source), "_priority": F.lit(priority)})
        for priority, (source, ranked) in enumerate(ranked_lists.items())
    ]
    order_by = ["_priority", "_rank"]
    entries = (
        union_by_name(tagged_lists)
        .withColumnRenamed("rank", "_rank")
        .repartition(*group_by)
    )
    deduplicated = top_per_group(
        entries, [*group_by, *map(quoted, dedup_cols)], order_by, 1, "_copy"
    )
    return top_per_group(deduplicated, group_by, order_by, n).drop(*order_by, "_copy")
