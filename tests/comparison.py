"""Helpers for order-insensitive result comparison with floating-point tolerance."""

import math
from functools import cache
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from shelfmark.plans.definitions import build_job_sql


def run_sql(data_dir, query: str) -> pa.Table:
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.sql(f"CREATE VIEW {path.stem} AS SELECT * FROM '{path}'")
        return pa.table(connection.sql(query))


@cache
def defined_result(data_dir, job: str) -> pa.Table:
    return run_sql(data_dir, build_job_sql(job))


def collect_rows(result) -> list[tuple]:
    if isinstance(result, DataFrame):
        result = result.toArrow()
    if isinstance(result, pa.Table):
        return list(zip(*(column.to_pylist() for column in result.columns)))
    return [tuple(row) for row in result]


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    assert _get_column_types(actual) == _get_column_types(expected)
    assert_same_rows(actual, expected)


def assert_same_rows(actual, expected) -> None:
    actual, expected = (
        sorted(collect_rows(result), key=_sort_key) for result in (actual, expected)
    )
    mismatches = [
        (got, wanted)
        for got, wanted in zip(actual, expected)
        if not _is_close(got, wanted)
    ]
    assert (
        not mismatches
    ), f"{len(mismatches)} of {len(actual)} rows differ, first: {mismatches[0]}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def _get_column_types(table: pa.Table) -> list[tuple[str, str]]:
    def normalise_type(data_type: pa.DataType) -> str:
        if pa.types.is_list(data_type):
            return f"list<{normalise_type(data_type.value_type)}>"
        return "timestamp" if pa.types.is_timestamp(data_type) else str(data_type)

    return [(field.name, normalise_type(field.type)) for field in table.schema]


def _sort_key(row: tuple) -> tuple:
    """Sort by exact values before floats, so floating-point error cannot change the order."""
    exact_key = [
        (
            (1, value)
            if value is not None and not isinstance(value, (float, list))
            else (0,)
        )
        for value in row
    ]
    return exact_key, [
        (1, round(value, 6)) if isinstance(value, float) else (0,) for value in row
    ]


def _is_close(got, wanted) -> bool:
    if isinstance(got, (tuple, list)) and isinstance(wanted, (tuple, list)):
        return len(got) == len(wanted) and all(map(_is_close, got, wanted))
    if isinstance(got, float) and isinstance(wanted, (float, int)):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=2e-9)
    return got == wanted
