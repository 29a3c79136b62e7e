"""Split delivered CSV files into records, parse valid records and report errors for invalid ones.

Deliveries arrive as a table with one row per file (``file_name``, ``feed``, ``csv_text``); see
``shelfmark.sources.delivery_folder`` for files on disk. Both sources are converted to a *records* table:

* ``record_no`` 0 represents the file itself, and ``rejected`` holds the file-level rejection reason, if any;
* 1, 2, ... are the records of an accepted file, each with its ``text`` and its file's ``header``.

A rejected file retains its full ``text``. If too large for a single value, it has one row per ``line_no`` (1-based).
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfmark.functions import csv_text
from shelfmark.operators.joins import ensure_parallelism
from shelfmark.sources.schemas import BOOK_KEY, FEED_COLUMNS, FEED_HEADERS

_DETAIL_COLUMNS = FEED_COLUMNS["detail"]
_PARSERS_BY_TYPE = {"double": csv_text.to_number, "bigint": csv_text.to_whole_number}


def parse_header_names(record: Column) -> Column:
    return F.transform(csv_text.split_fields(record), csv_text.trim_name)


def rejection_reason(has_valid_quoting: Column, header: Column) -> Column:
    """Return the file-level rejection reason, or null if the file can be loaded."""
    has_title, has_author = (
        F.array_contains(header, FEED_HEADERS[key]) for key in BOOK_KEY
    )
    has_duplicate_names = F.array_size(F.array_distinct(header)) < F.array_size(header)
    return (
        F.when(F.isnull("feed"), "unknown_feed")
        .when(~has_valid_quoting, "bad_quotes")
        .when(header.isNull(), "empty_file")
        .when(~(has_title & has_author) | has_duplicate_names, "bad_header")
    )


def split_into_records(files: DataFrame) -> DataFrame:
    """Explode one row per file into the records table, repartitioning to avoid skew from uneven file sizes."""
    text = csv_text.strip_byte_order_mark(F.col("csv_text"))
    split_df = ensure_parallelism(files, "file_name").withColumns(
        {
            "well_quoted": csv_text.is_well_quoted(text),
            "records": csv_text.split_records(text),
        }
    )
    validated_df = split_df.withColumn(
        "header", parse_header_names(F.get("records", 0))
    ).withColumn("rejected", rejection_reason(F.col("well_quoted"), F.col("header")))
    return (
        validated_df.selectExpr(
            "*",
            "posexplode(IF(rejected IS NULL, records, array(csv_text))) AS (place, text)",
        )
        .selectExpr(
            "file_name",
            "feed",
            "CAST(place AS bigint) AS record_no",
            "rejected",
            "header",
            "text",
        )
        .withColumn("line_no", F.lit(None).cast("bigint"))
        .repartition("file_name", "record_no")
    )


def _with_fields(records: DataFrame) -> DataFrame:
    return records.withColumn(
        "fields", F.when(F.col("record_no") > 0, csv_text.split_fields(F.col("text")))
    )


def parse_records(records: DataFrame) -> DataFrame:
    """Parse records into typed feed columns, ``other_columns``, and a rejection ``reason`` for invalid rows."""
    raw_cols = {
        name: csv_text.null_if_missing(
            F.expr(
                f"get(fields, CAST(array_position(header, '{header_name}') AS int) - 1)"
            )
        )
        for name, header_name in FEED_HEADERS.items()
    }
    numeric_cols = {
        name: _PARSERS_BY_TYPE[dtype](F.col(name))
        for name, dtype in _DETAIL_COLUMNS.items()
        if dtype in _PARSERS_BY_TYPE
    }
    typed_df = (
        _with_fields(records)
        .withColumns(raw_cols)
        .withColumns(
            {f"{name}_text": F.col(name) for name in numeric_cols} | numeric_cols
        )
    )
    parse_error = F.when(
        F.expr("array_size(fields) > array_size(header)"), "too_many_fields"
    )
    for name in numeric_cols:
        parse_error = parse_error.when(
            F.expr(f"{name} IS NULL AND {name}_text IS NOT NULL"), f"bad_{name}"
        )
    reason = F.coalesce("rejected", parse_error)
    parsed_struct = F.struct(
        *_DETAIL_COLUMNS,
        F.when(F.col("record_no") > 0, _build_other_columns_map()).alias(
            "other_columns"
        ),
        reason.alias("reason"),
        F.when(reason.isNotNull(), F.col("text")).alias("text"),
    )
    # Use a generator to block predicate pushdown. Otherwise Spark would duplicate the entire parsing
    # expression for each of these columns that a filter references.
    return typed_df.select(
        "file_name", "record_no", "feed", "line_no", F.inline(F.array(parsed_struct))
    )


def _build_other_columns_map() -> Column:
    """Collect fields with unknown headers into a map, keeping the schema stable when files add columns.

    Keys are converted to snake case, unless that would produce duplicate keys within a file.
    """
    unknown_headers = F.array_except("header", F.lit(list(FEED_HEADERS.values())))
    snake_names = F.transform(unknown_headers, csv_text.snake_case)
    keys = F.when(
        F.array_size(F.array_distinct(snake_names)) == F.array_size(snake_names),
        snake_names,
    ).otherwise(unknown_headers)

    def get_field_value(name: Column) -> Column:
        return csv_text.null_if_missing(
            F.get("fields", F.array_position("header", name).cast("int") - 1)
        )

    return F.map_from_arrays(keys, F.transform(unknown_headers, get_field_value))


def get_valid_rows(parsed_df: DataFrame) -> DataFrame:
    return parsed_df.filter("record_no > 0 AND reason IS NULL").drop(
        "reason", "line_no", "text"
    )


def build_feed_table(parsed_df: DataFrame, feed: str) -> DataFrame:
    """Return a feed's valid rows, ready for cleaning, with a string column for each unknown header.

    Cleaning only compares row ids, so a struct of ``file_name`` and ``record_no`` serves as the ``row_id``.
    """
    valid_df = (
        get_valid_rows(parsed_df)
        .filter(F.col("feed") == feed)
        .withColumn("row_id", F.struct("file_name", "record_no"))
    )
    headers = valid_df.select(F.explode(F.map_keys("other_columns"))).distinct()
    extra_cols = sorted(
        {name for (name,) in headers.collect()} - {"", "row_id", *FEED_COLUMNS[feed]}
    )
    return valid_df.select(
        "row_id",
        *FEED_COLUMNS[feed],
        *(F.col("other_columns")[name].alias(name) for name in extra_cols),
    )


def get_quarantined_rows(parsed_df: DataFrame) -> DataFrame:
    """Return rejected files and invalid records, with their raw text and rejection reason."""
    return parsed_df.filter("reason IS NOT NULL").select(
        "file_name", "record_no", "feed", "reason", "line_no", "text"
    )


def build_file_log(parsed_df: DataFrame) -> DataFrame:
    """Return each file's valid and invalid record counts and its rejection reason, if any."""
    return parsed_df.groupBy("file_name", "feed").agg(
        F.expr("count_if(record_no > 0 AND reason IS NULL) AS n_loaded"),
        F.expr("count_if(record_no > 0 AND reason IS NOT NULL) AS n_bad"),
        F.expr("max(IF(record_no = 0, reason, NULL)) AS rejected"),
    )


def infer_schema(records: DataFrame) -> DataFrame:
    """Infer the narrowest data type for each column of each feed, and report its file and value counts."""
    field_values = (
        _with_fields(records.filter("rejected IS NULL"))
        .selectExpr(
            "feed",
            "record_no",
            "fields",
            "posexplode(IF(array_size(fields) > array_size(header), NULL, header)) AS (place, column_name)",
        )
        .withColumn("value", csv_text.null_if_missing(F.get("fields", "place")))
    )
    counts = field_values.groupBy("feed", "column_name").agg(
        F.expr("count_if(record_no = 0) AS n_files"),
        F.expr("count(value) AS n_values"),
        F.expr("count_if(record_no > 0 AND value IS NULL) AS n_missing"),
        F.count(csv_text.to_number(F.col("value"))).alias("n_numbers"),
        F.count(csv_text.to_whole_number(F.col("value"))).alias("n_whole"),
    )
    return counts.selectExpr(
        "feed",
        "column_name",
        """CASE WHEN n_numbers < n_values THEN 'string'
                WHEN n_values > 0 AND n_whole = n_values THEN 'bigint'
                ELSE 'double' END AS inferred_type""",
        "n_files",
        "n_values",
        "n_missing",
        "n_values - n_numbers AS n_not_numeric",
    )
