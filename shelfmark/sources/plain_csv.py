"""Plain CSV catalogs with a header but no ids or schema. Rows are ordered by file name, then position in the file."""

import logging
import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfmark.functions import csv_text
from shelfmark.functions.columns import quoted
from shelfmark.operators.joins import lookup_join
from shelfmark.operators.ordering import add_row_numbers, running_total
from shelfmark.settings import MIB, WHOLE_FILE_BYTES
from shelfmark.sources.catalog_csv import read_catalog_csv
from shelfmark.sources.delivery_folder import assemble_records
from shelfmark.sources.schemas import DERIVED_COLUMNS, TABLE_SCHEMAS
from shelfmark.sources.staging import checkpoint, stage
from shelfmark.sources.tables import escape_glob

_KNOWN_COLUMN_TYPES = TABLE_SCHEMAS["books"] | DERIVED_COLUMNS


def read_plain_catalog(spark: SparkSession, path: str) -> DataFrame:
    """Read a CSV file, or a folder of files with the same header, and add a zero-based ``row_id``.

    Catalog columns are matched regardless of case and spacing (``Book Name``, ``Price_x``) and cast to their types.
    A malformed number raises an error. Other columns keep their names and remain strings. An existing ``row_id``
    column is preserved.
    """
    pattern = escape_glob(str(path))
    raw_df = read_catalog_csv(spark, pattern)
    records = raw_df.withColumn(
        "_place",
        F.struct(F.col("_metadata.file_path"), F.monotonically_increasing_id()),
    )
    if (
        not spark.read.format("binaryFile")
        .load(pattern)
        .filter(f"length > {WHOLE_FILE_BYTES.of(spark)}")
        .isEmpty()
    ):
        if (split_records := _read_in_splits(spark, pattern, raw_df.columns)) is None:
            logging.getLogger(__name__).warning(
                "%s is irregular CSV, so one task reads each file whole", path
            )
        else:
            records = split_records
    catalog = records.select(*map(_cast_column, raw_df.columns), "_place")
    return (
        catalog
        if "row_id" in catalog.columns
        else add_row_numbers(catalog, ["_place"], "row_id").frame
    ).drop("_place")


def read_exported_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """Like ``read_plain_catalog``, but for a folder that ``write_catalog_csv`` wrote without ids.

    File sizes are bounded, so each file is read by a single task. ``row_id`` is derived from a record's position in
    its file and the row counts of the preceding files, which avoids shuffling the text.
    """
    raw_df = read_catalog_csv(spark, escape_glob(str(folder)))
    position_columns = F.col("_metadata.file_name").alias(
        "_file"
    ), F.monotonically_increasing_id().alias("_serial")
    records = checkpoint(
        raw_df.select(*map(_cast_column, raw_df.columns), *position_columns)
    )
    file_stats = checkpoint(
        records.groupBy("_file").agg(
            F.count("*").alias("rows"), F.max("_serial").alias("last")
        )
    )
    cumulative_counts = running_total(
        file_stats.withColumn("folder", F.lit(0)), ["folder"], "_file", "rows", "so_far"
    )
    with_offsets = lookup_join(
        records,
        cumulative_counts.selectExpr("_file", "so_far - 1 - last AS _shift"),
        ["_file"],
        spread_by=["_serial"],
    )
    return with_offsets.selectExpr("_serial + _shift AS row_id", "*").drop(
        "_file", "_serial", "_shift"
    )


def sort_for_export(
    catalog: DataFrame, id_columns: Sequence[str] = ("row_id",)
) -> DataFrame:
    """Range-partition and sort by the id columns so that output files preserve row order, then drop the ids."""
    return (
        catalog.repartitionByRange(*id_columns)
        .sortWithinPartitions(*id_columns)
        .drop(*id_columns)
    )


def _read_in_splits(
    spark: SparkSession, pattern: str, headers: list[str]
) -> DataFrame | None:
    """Read records as string columns plus their ``_place``, using multiple tasks per file.

    Return None if the files need Spark's own parser because of stray quotes, CR-only line endings or mismatched headers.
    """
    length_limited_reader = spark.read.option(
        "mapreduce.input.linerecordreader.line.maxlength", MIB
    )
    first_line = length_limited_reader.text(pattern, lineSep="\n").first()
    if first_line is None or "\r" in first_line.value[:-1]:
        return None
    position_expr = "struct(_metadata.file_block_start AS block, monotonically_increasing_id() AS serial) AS place"
    lines = spark.read.text(pattern, lineSep="\n")
    lines = checkpoint(
        lines.selectExpr("_metadata.file_path AS file_name", position_expr, "value")
    )
    line_endings = lines.filter("place.block = 0").groupBy("file_name")
    line_endings = stage(
        line_endings.agg(
            F.min_by(F.col("value").endswith("\r"), "place.serial").alias("is_crlf")
        )
    )
    files, records = assemble_records(
        lookup_join(lines, line_endings, ["file_name"], spread_by=["place"]), "is_crlf"
    )
    if not files.frame.filter("NOT well_quoted").isEmpty():
        return None

    # Match Spark's parser, which also normalises a file's line ending to LF inside quoted fields.
    fields = csv_text.split_fields(
        F.expr(r"IF(is_crlf, replace(text, '\r\n', '\n'), text)")
    ).alias("fields")
    records = lookup_join(records, files, ["file_name"], spread_by=["record_no"])
    records = checkpoint(
        records.select(F.struct("file_name", "record_no").alias("_place"), fields)
    )
    if (
        not records.filter("_place.record_no = 0")
        .filter(F.col("fields") != F.lit(headers))
        .isEmpty()
    ):
        return None
    if (
        malformed := records.filter(F.size("fields") != len(headers))
        .select("_place.*")
        .first()
    ):
        raise ValueError(
            f"record {malformed.record_no} of {malformed.file_name} does not have {len(headers)} fields"
        )
    columns = (
        csv_text.null_if_missing(F.col("fields")[index]).alias(header)
        for index, header in enumerate(headers)
    )
    return records.filter("_place.record_no > 0").select(*columns, "_place")


def _cast_column(header: str) -> Column:
    name = re.sub(r"\W+", "_", header.strip().lower())
    column = F.col(quoted(header))
    if name not in _KNOWN_COLUMN_TYPES:
        return column.alias(header.strip())
    if _KNOWN_COLUMN_TYPES[name] == "string":
        return column.alias(name)
    number = (
        csv_text.to_number(column)
        if _KNOWN_COLUMN_TYPES[name] == "double"
        else csv_text.to_whole_number(column)
    )
    parse_error = F.when(
        column.isNotNull(),
        F.raise_error(F.concat(F.lit(f"{header} is not a number: "), column)),
    )
    return F.coalesce(number, parse_error).cast(_KNOWN_COLUMN_TYPES[name]).alias(name)
