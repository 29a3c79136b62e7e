"""Helpers for referencing columns by name."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_column(value: Column | str) -> Column:
    return F.col(value) if isinstance(value, str) else value


def quoted(name: str) -> str:
    """Backtick-quote a column name. Names derived from data may contain dots or backticks."""
    return "`" + name.replace("`", "``") + "`"
