"""Checkpoint intermediate results to the cluster's shared folder so that they survive executor loss."""

import tempfile
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, replace
from threading import Thread

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    NumericType,
    StringType,
    StructField,
    StructType,
)

from shelfmark.functions.columns import quoted
from shelfmark.settings import BROADCAST_TABLE_BYTES

SHARED_FOLDER_KEY = "spark.checkpoint.dir"

_ROW_OVERHEAD_BYTES = 32
_REPORT_SECONDS = 10


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may do without the setting."""
    sc = spark.sparkContext
    checkpoint_dir = sc.getCheckpointDir()
    folder = spark.conf.get(SHARED_FOLDER_KEY, None) or checkpoint_dir
    if not folder:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {SHARED_FOLDER_KEY} to a folder that all executors can reach"
            )
        folder = tempfile.mkdtemp(prefix="shelfmark-")
    if not checkpoint_dir:
        sc.setCheckpointDir(folder)
    return folder


def new_staging_path(spark: SparkSession) -> str:
    return f"{get_shared_folder(spark)}/shelfmark-{uuid.uuid4().hex}"


@dataclass(frozen=True)
class Staged:
    """A materialised DataFrame with size statistics for choosing a join strategy."""

    frame: DataFrame
    rows: int
    bytes: int

    @property
    def fits_broadcast(self) -> bool:
        return self.bytes <= BROADCAST_TABLE_BYTES.of(self.frame.sparkSession)

    def narrowed(self, transform: Callable[[DataFrame], DataFrame]) -> "Staged":
        """Apply a transformation that adds no data, such as a filter or rename. The sizes become upper bounds."""
        return replace(self, frame=transform(self.frame))


def checkpoint(df: DataFrame) -> DataFrame:
    """Materialise a DataFrame for reuse and truncate its lineage."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


def stage(table: DataFrame | Staged) -> Staged:
    """Checkpoint a table and collect its row count and estimated size in the same pass."""
    if isinstance(table, Staged):
        return table
    size_exprs = [str(_ROW_OVERHEAD_BYTES), *(_width(field) for field in table.schema)]
    metrics = [
        F.expr("count(*) AS rows"),
        F.expr(f"coalesce(sum(0L + {' + '.join(size_exprs)}), 0) AS bytes"),
    ]
    observation = Observation()
    df = checkpoint(table.observe(observation, *metrics))
    return Staged(df, **(_reported(observation) or df.agg(*metrics).first().asDict()))


def run_concurrently(spark: SparkSession, *steps: Callable) -> list:
    """Run independent steps concurrently so that one step's straggler tasks do not leave the cluster idle."""
    with ThreadPoolExecutor(len(steps)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
    return [future.result() for future in futures]


def _reported(observation: Observation) -> dict:
    """Return the observed metrics, or an empty dict on timeout, since a busy cluster may drop the listener event."""
    metrics = {}
    fetch_thread = Thread(target=lambda: metrics.update(observation.get), daemon=True)
    fetch_thread.start()
    fetch_thread.join(_REPORT_SECONDS)
    return metrics


def _width(field: StructField) -> str:
    """Return a SQL expression that estimates a value's in-memory size in bytes."""
    name, dtype = quoted(field.name), field.dataType
    if isinstance(dtype, (StringType, BinaryType)):
        return f"16 + coalesce(octet_length({name}), 0)"
    if isinstance(dtype, ArrayType) and (
        words_per_element := _count_numeric_fields(dtype.elementType)
    ):
        return f"24 + {8 * words_per_element}L * coalesce(array_size({name}), 0)"
    if isinstance(dtype, (ArrayType, MapType, StructType)):
        return f"24 + coalesce(octet_length(to_json({name})), 0)"
    return "8"


def _count_numeric_fields(dtype: DataType) -> int:
    """Return the size in eight-byte words of a numeric type or an all-numeric struct, or 0 for any other type."""
    if isinstance(dtype, StructType) and all(
        isinstance(field.dataType, NumericType) for field in dtype
    ):
        return len(dtype) + 2
    return int(isinstance(dtype, NumericType))
