"""Descriptive statistics for a catalog. Per-genre statistics require a ``genre`` column."""

from collections.abc import Sequence
from itertools import product

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfmark.functions.books import ALL_GENRES
from shelfmark.operators.ordering import add_row_numbers, top_rows

MEASURES = ("rating", "number_of_reviews_x", "price_x")

# The rating slider ranges from 0 to 5 in steps of 0.1.
SLIDER_STEPS = 50
STEPS_PER_STAR = 10

# 2**14 HyperLogLog registers give a standard error of 0.8%; low cardinalities are nearly exact.
_SKETCH_BITS = 14

# The quantile rank error is at most the group size divided by this value.
_QUANTILE_ACCURACY = 1000


def genre_counts(catalog: DataFrame) -> DataFrame:
    return catalog.groupBy("genre").agg(F.count("*").alias("n_books"))


def count_genres(catalog: DataFrame) -> DataFrame:
    return catalog.agg(F.count_distinct("genre").alias("n_genres"))


def top_genres(catalog: DataFrame, n: int = 10) -> DataFrame:
    return top_rows(genre_counts(catalog), [F.desc("n_books"), "genre"], n)


def rank_genres(catalog: DataFrame) -> DataFrame:
    """Return each genre's book count and rank. Genres are free text, so their cardinality is unbounded."""
    ranked = add_row_numbers(
        genre_counts(catalog), [F.desc("n_books"), "genre"], "rank", start=1
    )
    return ranked.frame.selectExpr(
        "genre", "n_books", "rank", f"{ranked.rows}L AS n_genres"
    )


def author_mean_rating(catalog: DataFrame) -> DataFrame:
    """Compute each author's unweighted mean rating, with no minimum book count."""
    return catalog.groupBy("author").agg(
        F.count("*").alias("n_books"),
        F.count("rating").alias("n_rated"),
        F.avg("rating").alias("mean_rating"),
    )


def top_authors(catalog: DataFrame, n: int = 10) -> DataFrame:
    return top_rows(
        author_mean_rating(catalog),
        [F.round("mean_rating", 9).desc_nulls_last(), "author"],
        n,
    )


def correlation_matrix(
    catalog: DataFrame, columns: Sequence[str] = MEASURES
) -> DataFrame:
    """Compute pairwise Pearson correlations in one pass, using rows where both columns are non-null.

    Returns a null correlation for a constant column, where Spark's ``corr`` would raise an error.
    """

    def build_corr_sql(a: str, b: str) -> str:
        both_not_null = " AND ".join(f"{name} IS NOT NULL" for name in sorted({a, b}))
        x, y = (
            f"IF({both_not_null}, CAST({name} AS double), NULL)"
            for name in sorted((a, b))
        )
        corr = f"try_divide(covar_pop({x}, {y}), stddev_pop({x}) * stddev_pop({y}))"
        clamped_corr = "1D" if a == b else f"greatest(-1D, least(1D, {corr}))"
        has_variance = f"min({x}) < max({x}) AND min({y}) < max({y})"
        return f"struct('{a}' AS col_a, '{b}' AS col_b, count({x}) AS n, IF({has_variance}, {clamped_corr}, NULL) AS corr)"

    cells_sql = ", ".join(build_corr_sql(a, b) for a, b in product(columns, repeat=2))
    return catalog.selectExpr(f"array({cells_sql}) AS cells").selectExpr(
        "inline(cells)"
    )


def _with_total_rows(catalog: DataFrame) -> DataFrame:
    """Emit each row twice: once under its own genre, and once under "All" with ``is_total`` set."""
    exploded = catalog.withColumn("is_total", F.expr("explode(array(false, true))"))
    return exploded.withColumn("genre", F.expr(f"IF(is_total, '{ALL_GENRES}', genre)"))


def slider_rollup(catalog: DataFrame) -> DataFrame:
    """Compute the book count, distinct title count and mean rating per genre and rating slider step.

    Books and titles are pre-aggregated at the highest rating threshold they meet. Only these aggregates,
    a few per genre, are then exploded to the lower steps.
    """
    nearest_step = (
        f"CAST(rint(least(rating * {STEPS_PER_STAR}, {SLIDER_STEPS})) AS int)"
    )
    last_step = F.expr(
        f"{nearest_step} - IF(rating >= {nearest_step} / {STEPS_PER_STAR}D, 0, 1)"
    ).alias("last_step")
    group_keys = ["is_total", "genre"]
    per_title = (
        _with_total_rows(catalog.filter("rating >= 0"))
        .groupBy(*group_keys, "book_name", last_step)
        .agg(F.count("*").alias("n_books"), F.sum("rating").alias("total"))
    )
    is_max_title_step = F.col("last_step") == F.max("last_step").over(
        Window.partitionBy(*group_keys, "book_name")
    )
    sum_exprs = [F.sum(name).alias(name) for name in ("n_books", "n_titles", "total")]
    return (
        per_title.withColumn("n_titles", is_max_title_step.cast("int"))
        .groupBy(*group_keys, "last_step")
        .agg(*sum_exprs)
        .withColumn("step", F.expr("explode(sequence(0, last_step))"))
        .groupBy(*group_keys, "step")
        .agg(*sum_exprs)
        .selectExpr(
            *group_keys, "step", "n_books", "n_titles", "total / n_books AS mean_rating"
        )
    )


def approx_distinct_counts(catalog: DataFrame) -> DataFrame:
    """Estimate distinct title and author counts per genre, merging the HLL sketches for the overall total."""
    columns_by_alias = {"n_titles": "book_name", "n_authors": "author"}
    # Hash the values first, because the sketch would otherwise skip empty strings.
    sketches = catalog.groupBy("genre").agg(
        F.count("*").alias("n_books"),
        *(
            F.hll_sketch_agg(F.xxhash64(column), _SKETCH_BITS).alias(name)
            for name, column in columns_by_alias.items()
        ),
    )
    return (
        _with_total_rows(sketches)
        .groupBy("is_total", "genre")
        .agg(
            F.sum("n_books").alias("n_books"),
            *(
                F.hll_sketch_estimate(F.hll_union_agg(name)).alias(name)
                for name in columns_by_alias
            ),
        )
    )


def approx_quartiles(
    catalog: DataFrame, columns: Sequence[str] = MEASURES
) -> DataFrame:
    """Estimate the quartiles of each measure, per genre and overall."""
    summaries_sql = ", ".join(
        f"""struct('{name}' AS measure, count({name}) AS n,
                   percentile_approx(CAST({name} AS double), array(0.25, 0.5, 0.75), {_QUANTILE_ACCURACY}) AS q)"""
        for name in columns
    )
    return (
        _with_total_rows(catalog)
        .groupBy("is_total", "genre")
        .agg(F.expr(f"array({summaries_sql}) AS summaries"))
        .selectExpr("is_total", "genre", "inline(summaries)")
        .filter("n > 0")
        .selectExpr(
            "is_total",
            "genre",
            "measure",
            "n",
            "q[0] AS q25",
            "q[1] AS q50",
            "q[2] AS q75",
        )
    )
