"""Read-only data quality reports on the input feeds and the effects of cleaning them."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfmark.functions.books import average_ratings
from shelfmark.functions.columns import quoted
from shelfmark.operators.cleaning import deduplicate_rows, drop_null_keys
from shelfmark.operators.joins import lookup_join, salted_join
from shelfmark.operators.ordering import union_by_name
from shelfmark.sources.schemas import BOOK_KEY
from shelfmark.sources.staging import checkpoint

# Rule name: (violation predicate, numeric value to report).
LISTING_RULES = {
    "no_title": ("book_name IS NULL", "NULL"),
    "no_author": ("author IS NULL", "NULL"),
    "no_rating": ("rating IS NULL", "NULL"),
    "rating_range": ("rating < 0 OR rating > 5", "rating"),
    "negative_reviews": ("number_of_reviews < 0", "number_of_reviews"),
    "negative_price": ("price < 0", "price"),
}


def union_feeds(base: DataFrame, detail: DataFrame) -> DataFrame:
    """Union both feeds, recording each row's source in the ``feed`` column."""
    return union_by_name(
        [
            base.withColumn("feed", F.lit("base")),
            detail.withColumn("feed", F.lit("detail")),
        ]
    )


def profile_table(df: DataFrame) -> DataFrame:
    """Return one row per column except ``row_id``, with its position, its null count and the table's shape."""
    columns = [name for name in df.columns if name != "row_id"]
    non_null_counts_sql = ", ".join(f"count({quoted(name)})" for name in columns)
    return (
        df.selectExpr("count(*) AS n_rows", f"array({non_null_counts_sql}) AS n_filled")
        .select("*", F.posexplode(F.lit(columns)).alias("place", "column_name"))
        .selectExpr(
            "column_name",
            "place + 1 AS position",
            f"{len(columns)} AS n_columns",
            "n_rows",
            "n_rows - n_filled[place] AS n_null",
        )
    )


def validate_listings(base: DataFrame, detail: DataFrame) -> DataFrame:
    """Check each feed row against ``LISTING_RULES`` and return one row per violation."""
    checks_sql = ", ".join(
        f"struct('{rule}' AS rule, CAST({value} AS double) AS value, {predicate} AS broken)"
        for rule, (predicate, value) in LISTING_RULES.items()
    )
    invalid_rows = union_feeds(base, detail).filter(
        " OR ".join(predicate for predicate, _ in LISTING_RULES.values())
    )
    return (
        invalid_rows.selectExpr("feed", "row_id", f"inline(array({checks_sql}))")
        .filter("broken")
        .drop("broken")
    )


def unmatched_listings(base: DataFrame, detail: DataFrame) -> DataFrame:
    """Return the rows that cleaning drops because their join key is null or has no match in the other feed."""
    listings = union_feeds(base, detail).select("feed", "row_id", *BOOK_KEY)
    keyed_rows = drop_null_keys(listings)
    unmatched_keys = (
        keyed_rows.groupBy(*BOOK_KEY)
        .agg(F.expr("every(feed = 'base') OR every(feed = 'detail') AS one_sided"))
        .filter("one_sided")
        .drop("one_sided")
    )
    null_key_rows = listings.filter("book_name IS NULL OR author IS NULL").withColumn(
        "reason", F.lit("no_key")
    )
    unmatched = lookup_join(
        keyed_rows, unmatched_keys, BOOK_KEY, "left_semi"
    ).withColumn("reason", F.lit("no_partner"))
    return null_key_rows.unionByName(unmatched)


def near_miss_listings(base: DataFrame, detail: DataFrame) -> DataFrame:
    """Return unmatched rows whose key matches the other feed when case, spacing and punctuation are ignored.

    ``partner_row_id`` is the first matching row in the other feed.
    """
    normalised = {
        f"loose_{key}": F.regexp_replace(F.lower(key), r"[\p{P}\p{Z}\p{Cc}]", "")
        for key in BOOK_KEY
    }
    candidates = (
        drop_null_keys(union_feeds(base, detail))
        .withColumns(
            normalised | {"feed": F.expr("IF(feed = 'base', 'detail', 'base')")}
        )
        .groupBy("feed", *normalised)
        .agg(F.min("row_id").alias("partner_row_id"))
    )
    unmatched = (
        unmatched_listings(base, detail)
        .filter("reason = 'no_partner'")
        .withColumns(normalised)
    )
    return lookup_join(unmatched, candidates, ["feed", *normalised]).select(
        "feed", "row_id", *BOOK_KEY, "partner_row_id"
    )


def merge_conflicts(base: DataFrame, detail: DataFrame) -> DataFrame:
    """Return the keys where the join fans out or the feeds disagree on rating or price.

    The largest difference follows from each feed's minimum and maximum, so no pairwise join is needed.
    """

    def build_max_diff_sql(column: str) -> str:
        base_sql, detail_sql = (
            f"IF(feed = '{feed}', {column}, NULL)" for feed in ("base", "detail")
        )
        return f"greatest(max({base_sql}) - min({detail_sql}), max({detail_sql}) - min({base_sql})) AS {column}_gap"

    return (
        drop_null_keys(union_feeds(base, detail))
        .groupBy(*BOOK_KEY)
        .agg(
            F.expr("count_if(feed = 'base') AS n_base"),
            F.expr("count_if(feed = 'detail') AS n_detail"),
            F.expr("count_if(feed = 'base') * count_if(feed = 'detail') AS n_pairs"),
            F.expr(build_max_diff_sql("rating")),
            F.expr(build_max_diff_sql("price")),
        )
        .filter("n_pairs > 1 OR rating_gap > 0 OR price_gap > 0")
    )


def cleaning_audit(base: DataFrame, detail: DataFrame) -> DataFrame:
    """Return a single row that reconciles the row counts across the cleaning steps.

    Joining the raw feeds can produce a huge result, partly because null keys match each other. The counts
    are therefore derived from equivalence classes of rows, without materialising the full join.
    """
    base_classes = _summarise_rating_classes(base, "x", undescribed="false")
    detail_classes = _summarise_rating_classes(
        detail, "y", undescribed="description IS NULL"
    )
    pair_counts = (
        salted_join(
            base_classes,
            detail_classes,
            BOOK_KEY,
            "class_x",
            "class_y",
            nulls_match=True,
        )
        .withColumn("keyed", F.expr("book_name IS NOT NULL AND author IS NOT NULL"))
        .groupBy(
            "class_x",
            "class_y",
            "keyed",
            "undescribed_y",
            average_ratings().alias("rating"),
        )
        .agg(
            F.expr("sum(rows_x * rows_y) AS merged"),
            F.expr("max(listings_x * listings_y) AS kept"),
        )
    )
    metric_exprs = {
        "n_merged": "merged",
        "n_repeats": "merged - kept",
        "n_keyless": "IF(keyed, 0, kept)",
        "n_clean": "IF(keyed, kept, 0)",
        "n_filled": "IF(keyed AND undescribed_y, kept, 0)",
        "n_unrated": "IF(keyed AND rating IS NULL, kept, 0)",
    }
    totals = pair_counts.selectExpr(
        *(f"coalesce(sum({expr}), 0) AS {name}" for name, expr in metric_exprs.items())
    )
    return totals.select(
        base.selectExpr("count(*)").scalar().alias("n_base"),
        detail.selectExpr("count(*)").scalar().alias("n_detail"),
        "*",
    )


def _summarise_rating_classes(
    feed: DataFrame, suffix: str, undescribed: str
) -> DataFrame:
    """Aggregate a feed to one row per equivalence class and rating.

    A listing here is a set of rows that differ only in rating; averaging ratings can create duplicates only
    within a listing. A listing with multiple ratings forms its own class. All other listings for a key are
    grouped into one class per rating.
    """
    listing_window = Window.partitionBy(
        *(quoted(name) for name in feed.columns if name not in ("row_id", "rating"))
    )
    multi_rating_class_id = F.when(
        F.count("*").over(listing_window) > 1, F.min("row_id").over(listing_window)
    )
    classes = (
        deduplicate_rows(feed, count_as="_copies")
        .withColumns(
            {"_own": multi_rating_class_id, "undescribed": F.expr(undescribed)}
        )
        .groupBy(*BOOK_KEY, "_own", "rating", "undescribed")
        .agg(
            F.expr("coalesce(_own, min(row_id)) AS class"),
            F.expr("count(*) AS listings"),
            F.expr("sum(_copies) AS rows"),
        )
        .drop("_own")
    )
    return checkpoint(
        classes.toDF(
            *(
                name if name in BOOK_KEY else f"{name}_{suffix}"
                for name in classes.columns
            )
        )
    )
