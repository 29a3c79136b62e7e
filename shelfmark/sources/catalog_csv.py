"""Lossless CSV import and export of tables.

Spark's defaults trim values, escape quotes with a backslash and split records on quoted newlines; the options
here follow RFC 4180 instead. Raw deliveries, whose headers and quoting may be malformed, are read by
``shelfmark.sources.deliveries``.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from shelfmark.functions.columns import quoted
from shelfmark.functions.csv_text import null_if_missing

# Multiline CSV files are not splittable across tasks, so cap the number of rows per file.
ROWS_PER_FILE = 250_000

_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_catalog_csv(df: DataFrame, path: str) -> None:
    """Write CSV files to a new directory, each with a header, nulls as empty fields and no index column."""
    df.write.options(
        **_CSV_OPTIONS, emptyValue="", maxRecordsPerFile=ROWS_PER_FILE
    ).csv(path)


def read_catalog_csv(
    spark: SparkSession, path: str | list[str], schema: StructType | str | None = None
) -> DataFrame:
    """Read exported CSV files, treating all columns as strings if no schema is provided.

    Missing-value markers become null; a mismatched header or malformed record raises an error.
    """
    options = {
        **_CSV_OPTIONS,
        "multiLine": True,
        "enforceSchema": False,
        "mode": "FAILFAST",
    }
    if schema is None:
        # Files read without a schema may come from other tools, so let Spark detect line endings from each header.
        del options["lineSep"]
    df = spark.read.options(**options).csv(path, schema)
    string_cols = [
        field.name for field in df.schema if isinstance(field.dataType, StringType)
    ]
    return df.withColumns(
        {name: null_if_missing(F.col(quoted(name))) for name in string_cols}
    )
