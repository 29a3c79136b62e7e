"""Input tables, each stored in a data folder as ``<name>.parquet`` (a single file or a folder of files)."""

import re
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from shelfmark.functions.columns import quoted
from shelfmark.sources.schemas import (
    TABLE_SCHEMAS,
    conform_to_schema,
    to_ddl,
    strip_column_names,
)

FILES_PER_BATCH = 1000


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that the path is matched literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def validate_input_table(df: DataFrame, name: str) -> DataFrame:
    """Trim an input table's column names and conform it to its schema, raising ``SchemaError`` if incompatible."""
    return conform_to_schema(strip_column_names(df), TABLE_SCHEMAS[name], name)


def file_stream(
    spark: SparkSession, schema: str, files_per_batch: int
) -> DataStreamReader:
    """Create a stream reader that accepts files of any age. By default Spark skips those a week older than the newest."""
    return spark.readStream.schema(schema).options(
        maxFilesPerTrigger=files_per_batch, maxFileAge="36500d"
    )


def stream_table(
    spark: SparkSession,
    data_dir: str,
    name: str,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Read a table as a stream, picking up files as they are added."""
    reader = file_stream(spark, to_ddl(TABLE_SCHEMAS[name]), files_per_batch)
    # The braces make the path a glob; a plain path would have to be a folder.
    return reader.parquet(f"{data_dir}/{{{name}.parquet}}")


def create_literal_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame from Python rows. Spark knows its size and reads it without Python workers."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def fingerprint(*dfs: DataFrame) -> str:
    """Compute a content hash of the DataFrames that is independent of row order and file layout."""
    all_hashes = None
    for index, df in enumerate(dfs):
        # xxhash64 skips nulls, so also hash a null indicator for each column.
        hash_inputs = ", ".join(
            f"{quoted(name)}, {quoted(name)} IS NULL" for name in sorted(df.columns)
        )
        salt = F.lit(f"{index} {sorted(df.dtypes)}")
        row_hashes = df.select(
            F.xxhash64(salt, F.expr(f"xxhash64({hash_inputs})")).alias("digest")
        )
        all_hashes = row_hashes if all_hashes is None else all_hashes.union(row_hashes)
    row_count, hash_sum = all_hashes.selectExpr(
        "count(*)", "sum(CAST(digest AS decimal(38, 0)))"
    ).first()
    return f"{row_count}:{hash_sum}"
