"""Helpers for reading a corpus and joining decisions computed on narrow tables back to its documents."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfmark.functions.columns import as_column
from shelfmark.operators.joins import ensure_parallelism
from shelfmark.operators.ordering import top_per_group
from shelfmark.sources.staging import Staged, stage
from shelfmark.sources.tables import table_path


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return ensure_parallelism(read_table(spark, data_dir, "documents"), "doc_id")


def text_bytes(text: Column | str = "text") -> Column:
    """Return the text as UTF-8 bytes, treating null as empty."""
    return F.coalesce(as_column(text), F.lit("")).cast("binary")


def valid_text(text: Column | str = "text") -> Column:
    """Sanitize text for Python by replacing null with an empty string and invalid UTF-8 with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(as_column(text), F.lit("")))


def lower_hex(expr: str) -> str:
    """Return SQL for lowercase hex encoding. Avoids ``lower``, which makes each new executor build ICU's case table."""
    return f"translate(hex({expr}), 'ABCDEF', 'abcdef')"


def row_key(*extra_cols: str) -> Column:
    """Build a join key from the document id and a content hash, so it works even with null or duplicate ids."""
    return F.struct(
        F.col("doc_id").cast("long").alias("id"),
        F.xxhash64("text", *extra_cols).alias("content"),
    )


def broadcast_if_small(table: Staged) -> DataFrame:
    """Add a broadcast hint if the table's measured size allows it. Intended for joins without key skew."""
    return F.broadcast(table.frame) if table.fits_broadcast else table.frame


def replicate_documents(
    docs: DataFrame, join_key: Column, decisions: DataFrame, num_copies: Column
) -> DataFrame:
    """Emit zero or more copies of each document according to ``decisions``.

    ``decisions`` has one row per row of ``docs``, with ``join_key`` stored as ``row_key``. Rows sharing a key count
    as one document, and the aggregate ``num_copies`` sets its output row count. Only keys that are duplicated or
    have a copy count other than 1 are joined back.
    """
    counts = decisions.groupBy("row_key").agg(
        F.count("*").alias("rows"), num_copies.alias("copies")
    )
    overrides = stage(counts.filter("rows > 1 OR copies != 1"))
    keyed_docs = docs.select(F.struct("*").alias("row"), join_key.alias("row_key"))
    joined = keyed_docs.join(broadcast_if_small(overrides), "row_key", "left")
    if not overrides.frame.filter("rows > 1").isEmpty():
        deduplicated = top_per_group(
            joined.filter("rows > 1"), ["row_key"], [F.to_json("row")], 1
        ).drop("rank")
        joined = joined.filter("coalesce(rows, 1) = 1").unionByName(deduplicated)
    return joined.selectExpr(
        "row", "explode(array_repeat(0, CAST(coalesce(copies, 1) AS int)))"
    ).select("row.*")


def filter_documents(docs: DataFrame, decisions: DataFrame) -> DataFrame:
    """Return the documents flagged as ``kept`` in ``decisions``, deduplicated by ``row_key``."""
    return replicate_documents(
        docs, row_key(), decisions, F.max(F.col("kept").cast("int"))
    )
