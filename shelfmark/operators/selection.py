"""Filters and projections for the dashboard controls, hidden gems, top-N lists and chart points."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfmark.functions.books import (
    ALL_GENRES,
    GEM_RATING_THRESHOLD,
    GEM_REVIEWS_THRESHOLD,
    GOOD_RATING,
    is_hidden_gem,
)
from shelfmark.operators.joins import lookup_join
from shelfmark.operators.ordering import (
    add_row_numbers,
    add_group_row_numbers,
    top_per_group,
    top_rows,
)
from shelfmark.sources.schemas import BOOK_CARD
from shelfmark.sources.staging import Staged, stage
from shelfmark.sources.tables import create_literal_table


def select_book_cards(catalog: DataFrame, *leading_cols: str) -> DataFrame:
    """Select ``leading_cols`` followed by title, author and rating."""
    return catalog.select(*leading_cols, *BOOK_CARD)


def preview(catalog: DataFrame, n: int = 5) -> DataFrame:
    return top_rows(catalog, ["row_id"], n)


def filter_genre(catalog: DataFrame, genre: str = ALL_GENRES) -> DataFrame:
    return catalog if genre == ALL_GENRES else catalog.filter(F.col("genre") == genre)


def filter_min_rating(catalog: DataFrame, min_rating: float = GOOD_RATING) -> DataFrame:
    """Keep books rated at least ``min_rating``. Null ratings are excluded, even at a threshold of 0."""
    return catalog.filter(F.col("rating") >= min_rating)


def create_filter_setting(
    spark: SparkSession, genre: str = ALL_GENRES, min_rating: float = GOOD_RATING
) -> DataFrame:
    """Create a single-row table of dashboard filter settings."""
    return create_literal_table(
        spark,
        [(0, genre, float(min_rating))],
        "filter_id bigint, genre string, min_rating double",
    )


def apply_filters(
    df: DataFrame, filters: DataFrame | Staged, spread_by: Sequence[str] = ("row_id",)
) -> DataFrame:
    """Apply a table of genre and rating filters, returning each row once per matching ``filter_id``.

    Each row is exploded into its own genre and "All", which makes this an equi-join.
    """
    settings = stage(filters).narrowed(
        lambda filters_df: filters_df.selectExpr(
            "filter_id", "genre AS _choice", "min_rating AS _min_rating"
        )
    )
    exploded = df.withColumn(
        "_choice", F.explode(F.array_distinct(F.array("genre", F.lit(ALL_GENRES))))
    )
    filtered = lookup_join(exploded, settings, ["_choice"], spread_by=spread_by).filter(
        "rating >= _min_rating"
    )
    return filtered.drop("_choice", "_min_rating")


def genre_options(catalog: DataFrame) -> DataFrame:
    """Return the genre filter options: "All" at position 0, then every genre in first-seen order."""
    genres = catalog.groupBy("genre").agg(F.min("row_id").alias("first_row_id"))
    all_option = create_literal_table(
        catalog.sparkSession,
        [(0, ALL_GENRES, None)],
        "position bigint, genre string, first_row_id bigint",
    )
    return all_option.unionByName(
        add_row_numbers(genres, ["first_row_id"], "position", start=1).frame
    )


def title_options(filtered_books: DataFrame) -> DataFrame:
    """Return the distinct titles for each ``filter_id`` in first-seen order."""
    titles = filtered_books.groupBy("filter_id", "book_name").agg(
        F.min("row_id").alias("first_row_id")
    )
    numbered = add_group_row_numbers(
        titles, ["filter_id"], ["first_row_id"], "position"
    )
    return numbered.select("filter_id", "position", "book_name", "first_row_id")


def filter_hidden_gems(
    catalog: DataFrame,
    rating_above: float = GEM_RATING_THRESHOLD,
    reviews_below: int = GEM_REVIEWS_THRESHOLD,
) -> DataFrame:
    return catalog.filter(
        is_hidden_gem(rating_above=rating_above, reviews_below=reviews_below)
    )


def first_hidden_gems(catalog: DataFrame, n: int = 5) -> DataFrame:
    """Return the hidden gems shown on the dashboard: the first ``n`` in table order, not the highest rated."""
    return preview(filter_hidden_gems(catalog), n)


def mark_hidden_gems(catalog: DataFrame, n: int = 5) -> DataFrame:
    """Return all hidden gems, with ``shown`` set to true for the first ``n``."""
    max_shown_id = first_hidden_gems(catalog, n).selectExpr("max(row_id)").scalar()
    return filter_hidden_gems(catalog).withColumn(
        "shown", F.col("row_id") <= max_shown_id
    )


def top_rated_books(catalog: DataFrame, n: int = 5) -> DataFrame:
    return top_rows(catalog, [F.desc_nulls_last("rating"), "row_id"], n)


def popular_by_genre(features: DataFrame, n: int = 5) -> DataFrame:
    return top_per_group(
        features.filter("rating IS NOT NULL"),
        ["genre"],
        [F.desc("popularity"), "row_id"],
        n,
    )


def rating_vs_reviews(catalog: DataFrame, *leading_cols: str) -> DataFrame:
    """Return the points of the review count vs. rating chart, with ``leading_cols`` first."""
    points = catalog.filter("rating IS NOT NULL AND number_of_reviews_x IS NOT NULL")
    return points.select(
        *leading_cols, "row_id", "book_name", "number_of_reviews_x", "rating"
    )


def with_chart_flags(points: DataFrame) -> DataFrame:
    """Flag the points shown in the dashboard's default view and in the hidden gems chart."""
    return points.withColumns(
        {"in_dashboard": F.col("rating") >= GOOD_RATING, "is_gem": is_hidden_gem()}
    )


def price_vs_rating(catalog: DataFrame) -> DataFrame:
    return catalog.filter("price_x IS NOT NULL AND rating IS NOT NULL").select(
        "row_id", "price_x", "rating"
    )


def uniform_sample(catalog: DataFrame, n: int = 1000, seed: int = 42) -> DataFrame:
    """Return a deterministic uniform sample of exactly ``n`` rows, independent of storage and partitioning.

    The rows with the lowest hashes are selected. A hash threshold is applied before sorting, so that
    thousands of tasks do not each send ``n`` rows to a single task.
    """
    row_hash = F.xxhash64(F.lit(seed), "row_id")
    # About 2n + 100 rows pass the threshold; the probability that fewer than n do is below 1e-40.
    fraction = (2 * n + 100) / max(catalog.count(), 1)
    return (
        catalog.filter(row_hash / 2.0**64 + 0.5 <= fraction)
        .orderBy(row_hash, "row_id")
        .limit(n)
    )
