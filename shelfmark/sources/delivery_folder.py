"""Read a folder of delivered CSV files into the records table described in ``deliveries``.

Either each feed has its own path, or the feed is inferred from the file name (``base`` or ``detail``,
case-insensitive). A file that matches neither is rejected as ``unknown_feed``. As usual in Spark, files whose
names start with a dot or an underscore are ignored.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfmark.functions import csv_text
from shelfmark.operators.joins import lookup_join
from shelfmark.operators.ordering import (
    add_group_row_numbers,
    running_total,
    union_by_name,
)
from shelfmark.settings import WHOLE_FILE_BYTES
from shelfmark.sources.deliveries import (
    parse_header_names,
    rejection_reason,
    split_into_records,
)
from shelfmark.sources.staging import Staged, checkpoint, stage
from shelfmark.sources.tables import (
    FILES_PER_BATCH,
    escape_glob,
    file_stream,
    create_literal_table,
)

_FILE_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"


def _with_file_metadata(
    files: DataFrame, feed: str | None, url_column: str = "_metadata.file_path"
) -> DataFrame:
    file_name = F.expr(
        f"url_decode(replace(substring_index({url_column}, '/', -1), '+', '%2B'))"
    )
    inferred_feed = F.regexp_substr(
        F.lower(file_name), F.lit(r"(?<!\p{L})(?:base|detail)")
    )
    return files.withColumns(
        {"file_name": file_name, "feed": F.lit(feed) if feed else inferred_feed}
    )


def _files(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    return spark.read.format("binaryFile").load(paths)


def read_delivery_folder(
    spark: SparkSession, folder: str, feed: str | None = None
) -> DataFrame:
    return _read_records(spark, folder, feed).unionByName(
        find_empty_files(spark, folder, feed)
    )


def read_feed_files(spark: SparkSession, **paths: str) -> DataFrame:
    """Read records from one file or folder per feed, regardless of file names."""
    return union_by_name(
        [
            read_delivery_folder(spark, escape_glob(str(path)), feed)
            for feed, path in paths.items()
        ]
    )


def find_empty_files(
    spark: SparkSession, folder: str, feed: str | None = None
) -> DataFrame:
    """Find zero-byte files with an anti join, since Spark lists them but never reads them."""
    files = _files(spark, folder)
    listed_files = _with_file_metadata(
        create_literal_table(
            spark, ([url] for url in files.inputFiles()), "url string"
        ),
        feed,
        "url",
    )
    empty_files = listed_files.join(
        _with_file_metadata(files, feed).select("file_name"), "file_name", "left_anti"
    )
    return split_into_records(empty_files.withColumn("csv_text", F.lit("")))


def stream_delivery_folder(
    spark: SparkSession, folder: str, files_per_batch: int = FILES_PER_BATCH
) -> DataFrame:
    """Stream each new file's ``path`` and ``file_name``. Files must be fully written before they are moved in.

    A file name with a glob character makes Spark redeliver the folder's other files, so expect duplicates.
    """
    new_files = (
        file_stream(spark, _FILE_SCHEMA, files_per_batch)
        .format("binaryFile")
        .load(folder)
    )
    return new_files.selectExpr("path", "substring_index(path, '/', -1) AS file_name")


def read_batch_files(batch: DataFrame) -> DataFrame:
    """Read records from the files listed in one micro-batch of ``stream_delivery_folder``."""
    paths = [escape_glob(path) for (path,) in batch.select("path").distinct().collect()]
    if not paths:
        return split_into_records(
            batch.selectExpr("file_name", "'' AS feed", "'' AS csv_text")
        )
    return _read_records(batch.sparkSession, paths)


def _read_records(
    spark: SparkSession, paths: str | list[str], feed: str | None = None
) -> DataFrame:
    files = _files(spark, paths)
    max_bytes = WHOLE_FILE_BYTES.of(spark)
    small_files = _with_file_metadata(
        files.filter(f"length <= {max_bytes}"), feed
    ).withColumn("csv_text", F.col("content").cast("string"))
    if files.filter(f"length > {max_bytes}").isEmpty():
        return split_into_records(small_files)
    lines = spark.read.text(paths, lineSep="\n").filter(
        f"_metadata.file_size > {max_bytes}"
    )
    position = F.expr(
        "struct(_metadata.file_block_start AS block, monotonically_increasing_id() AS serial)"
    )
    return union_by_name(
        [
            split_into_records(small_files),
            _assemble_large_file_records(
                checkpoint(
                    _with_file_metadata(lines, feed).withColumn("place", position)
                )
            ),
        ]
    )


def assemble_records(lines: DataFrame, file_column: str) -> tuple[Staged, DataFrame]:
    """Assemble lines ``(file_name, place, value)`` into CSV records and return ``(files, records)``.

    ``files`` has ``file_name``, ``well_quoted`` and ``file_column``, which must be constant within a file.
    ``records`` has ``(file_name, record_no, text)`` for the files with valid quoting.
    A line continues a record if and only if an odd number of quotes precedes it in its file.
    """
    with_quote_counts = lines.withColumn(
        "quotes", F.expr("length(value) - length(replace(value, '\"', ''))")
    )
    with_quote_state = running_total(
        with_quote_counts, ["file_name"], "place", "quotes", "so_far"
    ).selectExpr(
        "file_name",
        file_column,
        "place",
        "quotes",
        "IF((so_far - quotes) % 2 = 1, '\"', '') AS reopening",
        "IF(so_far % 2 = 1, '\"', '') AS closing",
        r"IF(so_far % 2 = 1, value, regexp_replace(value, r'\r\z', '')) AS line",
    )
    record_lines = with_quote_state.filter("line <> '' OR reopening <> ''").withColumn(
        "starts", F.expr("IF(reopening = '', 1, 0)")
    )
    numbered_lines = checkpoint(
        running_total(record_lines, ["file_name"], "place", "starts", "number")
    )

    all_lines_valid = F.every(
        csv_text.is_well_quoted(F.concat("reopening", "line", "closing"))
    )
    well_quoted = all_lines_valid & (F.sum("quotes") % 2 == 0)
    files = stage(
        with_quote_state.groupBy("file_name", file_column).agg(
            well_quoted.alias("well_quoted")
        )
    )
    valid_lines = lookup_join(
        numbered_lines.drop(file_column), files, ["file_name"], spread_by=["place"]
    ).filter("well_quoted")
    records = valid_lines.groupBy("file_name", F.expr("number - 1 AS record_no")).agg(
        F.array_join(
            F.expr("sort_array(collect_list(struct(place, line))).line"), "\n"
        ).alias("text")
    )
    return files, records


def _assemble_large_file_records(lines: DataFrame) -> DataFrame:
    """Assemble records from the lines of files that are too large for one task."""
    files, records = assemble_records(lines, "feed")
    headers = stage(
        files.frame.join(records.filter("record_no = 0"), "file_name", "left")
        .withColumn("header", parse_header_names(F.col("text")))
        .select(
            "file_name",
            "feed",
            rejection_reason(F.col("well_quoted"), F.col("header")).alias("rejected"),
            "header",
        )
    )
    accepted_files = headers.narrowed(lambda df: df.filter("rejected IS NULL"))
    rejected_files = headers.narrowed(lambda df: df.filter("rejected IS NOT NULL"))
    data_records = lookup_join(
        records.filter("record_no > 0"),
        accepted_files,
        ["file_name"],
        spread_by=["record_no"],
    )
    raw_lines = lines.selectExpr("file_name", "place", "value AS text")
    rejected_lines = lookup_join(
        raw_lines, rejected_files, ["file_name"], spread_by=["place"]
    )
    numbered_rejected_lines = add_group_row_numbers(
        rejected_lines, ["file_name"], ["place"], "line_no"
    ).drop("place")
    return union_by_name(
        [
            data_records,
            union_by_name([accepted_files.frame, numbered_rejected_lines]).selectExpr(
                "*", "0L AS record_no"
            ),
        ]
    )
