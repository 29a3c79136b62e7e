"""Collaborative filtering. The catalog has no user data, so authors are used as a proxy for users."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfmark.operators.joins import lookup_join
from shelfmark.operators.ordering import add_row_numbers
from shelfmark.operators.rating_neighbours import cosine_knn
from shelfmark.sources.staging import Staged

# Maps rating matrix columns to the names that ``factorization`` expects.
RATER_COLUMN_MAPPING = {"author": "rater", "book_name": "title"}


def rating_matrix(catalog: DataFrame) -> DataFrame:
    """Build the author-by-title matrix of mean ratings in long format; missing entries represent 0."""
    rated_books = catalog.filter("rating IS NOT NULL")
    return rated_books.groupBy("author", "book_name").agg(
        F.avg("rating").alias("rating"), F.count("*").alias("n_ratings")
    )


def matrix_columns(matrix: DataFrame, titles: DataFrame) -> Staged:
    """Return the requested ``book_name`` values that exist in the matrix, with a 1-based ``position``."""
    matched = lookup_join(
        matrix,
        titles.select("book_name").distinct(),
        ["book_name"],
        "left_semi",
        ["author"],
    )
    return add_row_numbers(
        matched.select("book_name").distinct(), ["book_name"], "position", start=1
    )


def pivot_ratings(matrix: DataFrame, columns: Staged) -> DataFrame:
    """Pivot to one row per author, with a ``ratings`` array in the order of ``columns``."""
    cells_sql = "map_from_entries(collect_list(IF(position IS NULL, NULL, struct(position, rating)))) AS cells"
    ratings_sql = f"transform(array_repeat(0D, {columns.rows}), (zero, i) -> coalesce(try_element_at(cells, i + 1L), zero))"
    with_positions = lookup_join(
        matrix, columns, ["book_name"], "left", spread_by=["author"]
    )
    return (
        with_positions.groupBy("author")
        .agg(F.expr(cells_sql))
        .selectExpr("author", f"{ratings_sql} AS ratings")
    )


def recommend_titles(matrix: DataFrame, queries: DataFrame, n: int = 5) -> DataFrame:
    """Return the most similar titles for each query. Here ``title_pattern`` is an exact, case-sensitive title."""
    query_titles = queries.selectExpr("query_id", "title_pattern AS book_name")
    neighbours = cosine_knn(matrix, "book_name", "author", n, wanted=query_titles)
    return query_titles.join(neighbours, "book_name").selectExpr(
        "query_id", "rank", "neighbour AS book_name", "score"
    )
