"""Helpers for applying NumPy and Arrow functions to a column in size-bounded batches."""

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from shelfmark.settings import MIB

SLICE_BYTES = MIB
BATCH_BYTES = 6 * MIB

_BATCH_BYTES_CONF_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"

ArrayFunction = Callable[[pa.Array], pa.Array]


def map_slices(
    column: Column,
    make_mapper: Callable[[], ArrayFunction],
    return_type: str,
    slice_bytes: int = SLICE_BYTES,
) -> Column:
    """Apply an Arrow UDF to a string, binary or array column. ``make_mapper`` builds the function once per task."""
    limit_batches(SparkSession.active())

    def map_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        mapper = None
        for batch in batches:
            mapper = mapper or make_mapper()
            yield from map(mapper, _slice_by_bytes(batch, slice_bytes))

    return F.arrow_udf(map_batches, return_type)(column)


def limit_batches(spark: SparkSession) -> None:
    """Cap the size of Arrow batches sent to Python, unless the session already configures a limit.

    The default batch size is up to 64 MiB. Each task holds several copies of a batch in off-heap memory, which
    executors are slow to release.
    """
    if spark.conf.get(_BATCH_BYTES_CONF_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_CONF_KEY, str(BATCH_BYTES))


def _slice_by_bytes(values: pa.Array, target_bytes: int) -> Iterator[pa.Array]:
    """Split on row boundaries. A slice may exceed ``target_bytes``, but by less than the size of its last row."""
    is_list = pa.types.is_list(values.type)
    sizes = (
        (pc.list_value_length(values) if is_list else pc.binary_length(values))
        .fill_null(0)
        .to_numpy()
    )
    sizes = sizes.astype(np.int64) * (
        values.type.value_type.byte_width if is_list else 1
    )
    for start, end in pairwise(run_bounds((np.cumsum(sizes) - sizes) // target_bytes)):
        yield values[start:end]


def run_bounds(values: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal values, followed by the end offset of the last run."""
    if not len(values):
        return np.zeros(1, np.int64)
    return np.flatnonzero(np.concatenate([[True], values[1:] != values[:-1], [True]]))


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert segment sizes to cumulative offsets starting at 0."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])
