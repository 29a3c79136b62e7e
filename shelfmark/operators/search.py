"""Book search by title.

A table of title queries has ``query_id``, ``title_pattern`` and ``is_literal``. Patterns are case-insensitive
and match anywhere in a title. Spark compiles a pattern once only if it is a literal in the query plan, so
queries are collected in batches, and each batch takes one scan of the titles.
"""

from collections.abc import Callable, Iterator
from itertools import batched
from typing import NamedTuple

from pyspark.errors import IllegalArgumentException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfmark.functions.text import title_regex
from shelfmark.operators.joins import ensure_parallelism
from shelfmark.operators.ordering import union_by_name
from shelfmark.sources.staging import Staged, checkpoint, stage
from shelfmark.sources.tables import create_literal_table

QUERIES_PER_PASS = 256


class _Query(NamedTuple):
    query_id: int
    regex: str | None
    status_without_match: str


def create_title_query(
    spark: SparkSession, pattern: str, regex: bool = True
) -> DataFrame:
    """Create a table containing a single title query."""
    return create_literal_table(
        spark,
        [(0, pattern, not regex)],
        "query_id bigint, title_pattern string, is_literal boolean",
    )


def search_titles(catalog: DataFrame, queries: DataFrame) -> DataFrame:
    """Return ``query_id`` and the catalog row for every match. Null and invalid patterns match nothing."""
    return _process_query_batches(
        queries, lambda batch: _match_query_batch(catalog, batch)
    )


def resolve_queries(catalog: DataFrame, queries: DataFrame) -> DataFrame:
    """Return each query's ``status`` and the ``row_id`` of its first matching book.

    The status is ``found``, ``no_match``, ``no_pattern`` or ``invalid``.
    """

    def resolve_batch(batch: list[_Query]) -> DataFrame:
        first_matches = dict(
            _match_query_batch(catalog, batch)
            .groupBy("query_id")
            .agg(F.min("row_id"))
            .collect()
        )
        rows = [
            (
                query_id,
                "found" if query_id in first_matches else status,
                first_matches.get(query_id),
            )
            for query_id, _, status in batch
        ]
        return create_literal_table(
            catalog.sparkSession, rows, "query_id bigint, status string, row_id bigint"
        )

    return _process_query_batches(queries, resolve_batch)


def resolve_seeds(catalog: DataFrame, queries: DataFrame) -> Staged:
    """Map each matched ``query_id`` to ``seed_row_id``, the book its recommendations are based on."""
    matched = resolve_queries(catalog, queries).filter("row_id IS NOT NULL")
    return stage(matched.selectExpr("query_id", "row_id AS seed_row_id"))


def _process_query_batches(
    queries: DataFrame, process_batch: Callable[[list[_Query]], DataFrame]
) -> DataFrame:
    """Process and union all batches. All but the first are checkpointed eagerly so only their results are retained."""
    batches = _iter_query_batches(queries)
    first_result = process_batch(next(batches, []))
    return union_by_name(
        [first_result, *(checkpoint(process_batch(batch)) for batch in batches)]
    )


def _iter_query_batches(queries: DataFrame) -> Iterator[list[_Query]]:
    compile_regex = getattr(
        queries.sparkSession._jvm, "java.util.regex.Pattern"
    ).compile

    def parse_query(
        query_id: int, pattern: str | None, is_literal: bool | None
    ) -> _Query:
        if pattern is None:
            return _Query(query_id, None, "no_pattern")
        regex = title_regex(pattern, bool(is_literal))
        try:
            compile_regex(regex)
        except IllegalArgumentException:
            return _Query(query_id, None, "invalid")
        return _Query(query_id, regex, "no_match")

    rows = queries.select("query_id", "title_pattern", "is_literal")
    head = rows.take(QUERIES_PER_PASS + 1)
    for batch in batched(
        head if len(head) <= QUERIES_PER_PASS else rows.toLocalIterator(),
        QUERIES_PER_PASS,
    ):
        yield [parse_query(*row) for row in batch]


def _match_query_batch(catalog: DataFrame, batch: list[_Query]) -> DataFrame:
    valid_queries = [query for query in batch if query.regex is not None]
    if not valid_queries:
        return catalog.limit(0).selectExpr("CAST(NULL AS bigint) AS query_id", "*")
    title = F.col("book_name")
    matched_ids = F.array(
        *(F.when(title.rlike(query.regex), query.query_id) for query in valid_queries)
    )
    matched = ensure_parallelism(catalog).select(
        F.explode(matched_ids.cast("array<bigint>")).alias("query_id"), "*"
    )
    return matched.filter("query_id IS NOT NULL")
