"""Jobs that build the dashboard, the descriptive report, and their individual tables.

Dashboard jobs run for every filter setting in ``dashboard_filters``, or for one ``genre`` and ``min_rating`` if given.
"""

from pyspark.sql import DataFrame, SparkSession

from shelfmark.functions.books import ALL_GENRES, GOOD_RATING, UNKNOWN_GENRE
from shelfmark.operators import reports, selection, statistics
from shelfmark.operators.distribution import RatingDistribution, count_ratings
from shelfmark.operators.features import with_genre
from shelfmark.plans.inputs import DataDir, Inputs
from shelfmark.sources.schemas import BOOK_CARD
from shelfmark.sources.store import Store


def dashboard_tables(
    spark: SparkSession,
    data_dir: DataDir,
    out_dir: str | None = None,
    genre: str | None = None,
    min_rating: float | None = None,
) -> DataFrame:
    """Write all dashboard tables for every filter setting, and return the ``panels`` table."""
    inputs = Inputs(spark, data_dir)
    tables = reports.dashboard_tables(inputs.books, inputs.filters(genre, min_rating))
    return Store(spark, out_dir).overwrite(**tables).read("panels")


def catalog_report(
    spark: SparkSession, data_dir: DataDir, out_dir: str | None = None
) -> DataFrame:
    """Write all tables of the descriptive report, and return the ``sections`` table."""
    tables = reports.catalog_report(Inputs(spark, data_dir).books)
    return Store(spark, out_dir).overwrite(**tables).read("sections")


def preview_catalog(spark: SparkSession, data_dir: DataDir, n: int = 5) -> DataFrame:
    """Return the first ``n`` books in table order, with their genre."""
    return selection.preview(Inputs(spark, data_dir).books_with_genre, n)


def _get_filtered_books(
    inputs: Inputs, genre: str | None, min_rating: float | None
) -> DataFrame:
    return selection.apply_filters(
        inputs.books_with_genre, inputs.filters(genre, min_rating)
    )


def filter_catalog(
    spark: SparkSession,
    data_dir: DataDir,
    genre: str | None = None,
    min_rating: float | None = None,
) -> DataFrame:
    """List the books that match each setting of the dashboard's genre and rating filters."""
    return _get_filtered_books(Inputs(spark, data_dir), genre, min_rating).select(
        "filter_id", "row_id", *BOOK_CARD, "genre"
    )


def genre_options(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """List the genre filter options: "All", then every genre in first-seen order."""
    return selection.genre_options(Inputs(spark, data_dir).books_with_genre)


def title_options(
    spark: SparkSession,
    data_dir: DataDir,
    genre: str | None = None,
    min_rating: float | None = None,
) -> DataFrame:
    """List the selectable titles for each dashboard filter setting, in first-seen order."""
    return selection.title_options(
        _get_filtered_books(Inputs(spark, data_dir), genre, min_rating)
    )


def top_rated_books(
    spark: SparkSession,
    data_dir: DataDir,
    genre: str = ALL_GENRES,
    min_rating: float = GOOD_RATING,
    n: int = 5,
) -> DataFrame:
    """List the top-rated books for the given genre and minimum rating."""
    genre_books = selection.filter_genre(
        Inputs(spark, data_dir).books_with_genre, genre
    )
    filtered_books = selection.filter_min_rating(genre_books, min_rating)
    return selection.select_book_cards(
        selection.top_rated_books(filtered_books, n), "position", "row_id"
    )


def hidden_gems(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """List all highly rated books with few reviews, and flag the five that the dashboard shows."""
    gems = selection.mark_hidden_gems(Inputs(spark, data_dir).books)
    return gems.select("row_id", *BOOK_CARD, "number_of_reviews_x", "shown")


def popular_by_genre(spark: SparkSession, data_dir: DataDir, n: int = 5) -> DataFrame:
    """Rank the most popular books in each genre."""
    ranked = selection.popular_by_genre(Inputs(spark, data_dir).engineered, n)
    return ranked.select("genre", "rank", "row_id", *BOOK_CARD, "popularity")


def rating_vs_reviews(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Return the reviews vs. rating scatter plot points, with flags for the default view and hidden gems."""
    return selection.with_chart_flags(
        selection.rating_vs_reviews(Inputs(spark, data_dir).books)
    )


def price_vs_rating(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Return the price vs. rating scatter plot points."""
    return selection.price_vs_rating(Inputs(spark, data_dir).books)


def scatter_sample(spark: SparkSession, data_dir: DataDir, n: int = 1000) -> DataFrame:
    """Return a deterministic uniform sample of reviews vs. rating points, small enough to plot."""
    return selection.uniform_sample(
        selection.rating_vs_reviews(Inputs(spark, data_dir).books), n
    )


def genre_counts(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Count books per genre and rank the genres, treating a missing genre as "Unknown"."""
    return statistics.rank_genres(
        with_genre(Inputs(spark, data_dir).books, UNKNOWN_GENRE)
    )


def count_genres(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Count the distinct genres, treating a missing genre as "Unknown"."""
    return statistics.count_genres(
        with_genre(Inputs(spark, data_dir).books, UNKNOWN_GENRE)
    )


def top_genres(spark: SparkSession, data_dir: DataDir, n: int = 10) -> DataFrame:
    """List the most frequent genres, treating a missing genre as "Unknown"."""
    return statistics.top_genres(
        with_genre(Inputs(spark, data_dir).books, UNKNOWN_GENRE), n
    )


def author_mean_rating(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Return each author's book count and mean rating."""
    return statistics.author_mean_rating(Inputs(spark, data_dir).books)


def top_authors(spark: SparkSession, data_dir: DataDir, n: int = 10) -> DataFrame:
    """List the authors with the highest mean rating."""
    return statistics.top_authors(Inputs(spark, data_dir).books, n)


def rating_histogram(
    spark: SparkSession, data_dir: DataDir, bins: int | None = None
) -> DataFrame:
    """Count ratings in equal-width bins. By default, the bin count is derived from the data."""
    return RatingDistribution(
        count_ratings(Inputs(spark, data_dir).books), bins
    ).histogram()


def rating_density(
    spark: SparkSession, data_dir: DataDir, points: int = 200
) -> DataFrame:
    """Estimate the density curve overlaid on the rating histogram."""
    return RatingDistribution(count_ratings(Inputs(spark, data_dir).books)).density(
        points
    )


def correlation_matrix(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Compute pairwise correlations between rating, review count and price."""
    return statistics.correlation_matrix(Inputs(spark, data_dir).books)


def dashboard_rollup(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Precompute the dashboard's counts for every genre and every position of the rating slider."""
    return statistics.slider_rollup(Inputs(spark, data_dir).books_with_genre)


def approx_catalog_counts(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Estimate distinct title and author counts, per genre and overall."""
    return statistics.approx_distinct_counts(Inputs(spark, data_dir).books_with_genre)


def approx_genre_quantiles(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Estimate the quartiles of rating, review count and price, per genre and overall."""
    return statistics.approx_quartiles(Inputs(spark, data_dir).books_with_genre)
