"""Tables for the dashboard and the descriptive report. Rendering is left to a front end.

The small panels share one long-form schema: a name, ``position``, ``label``, ``author``, ``value`` and ``n``.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfmark.functions.books import UNKNOWN_GENRE
from shelfmark.operators import selection, statistics
from shelfmark.operators.distribution import RatingDistribution, count_ratings
from shelfmark.operators.features import with_genre
from shelfmark.operators.ordering import union_by_name, top_per_group
from shelfmark.sources.staging import checkpoint, stage

TOP_GENRES = 10
TOP_BOOKS = 5

_PANEL_COLUMNS = {
    "position": "int",
    "label": "string",
    "author": "string",
    "value": "double",
    "n": "bigint",
}
_HISTOGRAM_PANEL_EXPRS = {"position": "bin + 1", "value": "lower_edge", "n": "n_books"}
_GENRE_PANEL_EXPRS = {"position": "position", "label": "genre", "n": "n_books"}
_BOOK_PANEL_EXPRS = {
    "position": "position",
    "label": "book_name",
    "author": "author",
    "value": "rating",
}


def _build_panel(
    name: str, df: DataFrame, exprs: dict[str, str], *leading_cols: str
) -> DataFrame:
    casts = (
        f"CAST({exprs.get(column, 'NULL')} AS {dtype}) AS {column}"
        for column, dtype in _PANEL_COLUMNS.items()
    )
    return df.selectExpr(*leading_cols, f"'{name}' AS panel", *casts)


def dashboard_tables(catalog: DataFrame, filters: DataFrame) -> dict[str, DataFrame]:
    """Build the dashboard tables for each setting in ``filters``.

    The genre options and the hidden gems are not filtered.
    """
    books = with_genre(catalog)
    settings = stage(filters)
    filtered_books = selection.apply_filters(books, settings)

    # The panels filter per-genre aggregates rather than the individual books.
    counts_by_genre = checkpoint(count_ratings(books, "genre"))
    filtered_counts = selection.apply_filters(
        counts_by_genre, settings, spread_by=["genre", "rating"]
    )
    ratings = RatingDistribution(
        filtered_counts.groupBy("filter_id", "rating").agg(F.sum("n").alias("n"))
    )
    genres = filtered_counts.groupBy("filter_id", "genre").agg(
        F.sum("n").alias("n_books")
    )
    top_genres = top_per_group(
        genres, ["filter_id"], [F.desc("n_books"), "genre"], TOP_GENRES, "position"
    )

    rating_order = [F.desc("rating"), "row_id"]
    candidates = selection.apply_filters(
        top_per_group(books, ["genre"], rating_order, TOP_BOOKS), settings
    )
    top_books = top_per_group(
        candidates, ["filter_id"], rating_order, TOP_BOOKS, "position"
    )

    first_gems = selection.select_book_cards(
        selection.first_hidden_gems(books), "position"
    )
    gem_list = first_gems.selectExpr("collect_list(struct(*))").scalar()
    gems = settings.frame.select("filter_id", gem_list.alias("gems")).selectExpr(
        "filter_id", "inline(gems)"
    )

    panels = [
        _build_panel(
            "histogram", ratings.histogram(), _HISTOGRAM_PANEL_EXPRS, "filter_id"
        ),
        _build_panel("top_genres", top_genres, _GENRE_PANEL_EXPRS, "filter_id"),
        _build_panel("top_books", top_books, _BOOK_PANEL_EXPRS, "filter_id"),
        _build_panel("gems", gems, _BOOK_PANEL_EXPRS, "filter_id"),
    ]
    return {
        "panels": union_by_name(panels),
        "genre_options": selection.genre_options(books),
        "title_options": selection.title_options(filtered_books),
        "review_points": selection.rating_vs_reviews(filtered_books, "filter_id"),
    }


def catalog_report(catalog: DataFrame) -> dict[str, DataFrame]:
    """Build the descriptive report's ``sections`` table and the tables for its other charts."""
    books = with_genre(catalog, UNKNOWN_GENRE)
    columns = [name for name in catalog.columns if name != "row_id"]
    ratings = RatingDistribution(count_ratings(books))

    totals = statistics.genre_counts(books).selectExpr(
        "coalesce(sum(n_books), 0) AS books", "count(*) AS genres"
    )
    shape = totals.selectExpr(
        f"stack(3, 1, 'rows', books, 2, 'columns', {len(columns)}L, 3, 'genres', genres) AS (position, label, n)"
    )
    # With three measures, summing the 1-based row and column indices numbers the upper triangle from 3 to 5.
    measures = F.lit(list(statistics.MEASURES))
    indices = {
        side: F.array_position(measures, F.col(f"col_{side}")) for side in ("a", "b")
    }
    correlations = (
        statistics.correlation_matrix(books).withColumns(indices).filter("a < b")
    )
    authors = statistics.top_authors(books)

    sections = [
        _build_panel(
            "shape", shape, {"position": "position", "label": "label", "n": "n"}
        ),
        _build_panel("histogram", ratings.histogram(), _HISTOGRAM_PANEL_EXPRS),
        _build_panel(
            "top_genres", statistics.top_genres(books, TOP_GENRES), _GENRE_PANEL_EXPRS
        ),
        _build_panel(
            "correlation", correlations, {"position": "a + b - 2", "value": "corr"}
        ),
        _build_panel(
            "top_authors",
            authors,
            {"position": "position", "author": "author", "value": "mean_rating"},
        ),
        _build_panel("gems", selection.first_hidden_gems(books), _BOOK_PANEL_EXPRS),
    ]
    return {
        "sections": union_by_name(sections).withColumnRenamed("panel", "section"),
        "column_names": catalog.sparkSession.range(1).select(
            F.lit(columns).alias("names")
        ),
        "rating_density": ratings.density(),
        "review_points": selection.with_chart_flags(selection.rating_vs_reviews(books)),
        "price_points": selection.price_vs_rating(books),
    }
