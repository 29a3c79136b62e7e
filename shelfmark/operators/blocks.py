"""Serialise tables into one compressed binary value per block, for workloads that read the same rows many times."""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfmark.sources.staging import checkpoint


def hash_block_id(key: str, n_blocks: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(n_blocks)).cast("int")


def pack_blocks(
    df: DataFrame, block_id: Column, n_tasks: int, order_by: Sequence[str]
) -> DataFrame:
    """Serialise the sorted rows of each 0-based ``block`` into ``packed``, checkpointed in ``n_tasks`` partitions."""
    columns = df.columns

    def serialise_block(group: pa.Table) -> pa.Table:
        table = group.select(columns).sort_by(
            [(name, "ascending") for name in order_by]
        )
        sink = pa.BufferOutputStream()
        options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
        with pa.ipc.new_stream(sink, table.schema, options=options) as writer:
            writer.write_table(table)
        return pa.table(
            {"block": group["_block"][:1], "packed": [sink.getvalue().to_pybytes()]}
        )

    partitioned = df.withColumns(
        {"_block": block_id, "_task": block_id % n_tasks}
    ).repartitionById(n_tasks, "_task")
    return checkpoint(
        partitioned.groupBy("_task", "_block").applyInArrow(
            serialise_block, "block int, packed binary"
        )
    )


def unpack(packed: pa.BinaryScalar) -> pa.Table:
    return pa.ipc.open_stream(
        packed.as_buffer(), options=pa.ipc.IpcReadOptions(use_threads=False)
    ).read_all()


def cross_join_blocks(left: DataFrame, right: DataFrame) -> DataFrame:
    """Return every pair of packed blocks as ``left_block``, ``left``, ``right_block`` and ``right``.

    Tasks read the stored blocks directly, which avoids a shuffle. Each task holds one partition of ``right``
    in memory and streams one partition of ``left``.
    """
    return left.toDF("left_block", "left").crossJoin(
        right.toDF("right_block", "right").hint("shuffle_replicate_nl")
    )
