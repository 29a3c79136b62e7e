"""Merge a delivery's base and detail feeds into one clean catalog."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfmark.functions.books import NO_DESCRIPTION, average_ratings
from shelfmark.functions.columns import quoted
from shelfmark.operators.joins import find_hot_keys, salted_join
from shelfmark.operators.ordering import add_row_numbers
from shelfmark.sources.schemas import (
    BOOK_KEY,
    TABLE_SCHEMAS,
    require_columns,
    strip_column_names,
)
from shelfmark.sources.staging import Staged, checkpoint

# The source row ids of a merged row. In this order, they form the sort key of the cleaned catalog.
PAIR_IDS = ["base_row_id", "detail_row_id"]


def drop_null_keys(df: DataFrame, keys: Sequence[str] = BOOK_KEY) -> DataFrame:
    return df.filter(" AND ".join(f"{key} IS NOT NULL" for key in keys))


def fill_description(df: DataFrame, value: str = NO_DESCRIPTION) -> DataFrame:
    return df.withColumn("description", F.coalesce("description", F.lit(value)))


def drop_source_ratings(df: DataFrame) -> DataFrame:
    return df.drop("rating_x", "rating_y")


def deduplicate_rows(
    df: DataFrame, id_cols: Sequence[str] = ("row_id",), count_as: str | None = None
) -> DataFrame:
    """Deduplicate on all columns except ``id_cols``, keeping the row with the lowest ids. Nulls compare equal."""
    value_cols = [quoted(name) for name in df.columns if name not in id_cols]
    count_aggs = [F.count("*").alias(count_as)] if count_as else []
    if len(id_cols) == 1:
        deduplicated = df.groupBy(*value_cols).agg(
            F.min(*id_cols).alias(*id_cols), *count_aggs
        )
    else:
        # min(struct) uses a sort-based aggregation. A leading hash makes the sort far cheaper for similar rows.
        grouped = df.groupBy(F.xxhash64(*value_cols), *value_cols)
        deduplicated = grouped.agg(
            F.min(F.struct(*id_cols)).alias("_first"), *count_aggs
        ).select("*", "_first.*")
    return deduplicated.select(*id_cols, *value_cols, *([count_as] if count_as else []))


def merge_catalogs(
    base: DataFrame,
    detail: DataFrame,
    keys: Sequence[str] = BOOK_KEY,
    nulls_match: bool = True,
    hot: Staged | None = None,
) -> DataFrame:
    """Inner join ``base`` and ``detail`` on ``keys``. Shared columns get the suffixes ``_x`` and ``_y``."""
    shared_cols = (set(base.columns) & set(detail.columns)) - {"row_id", *keys}
    left = base.withColumnsRenamed(
        {"row_id": PAIR_IDS[0]} | {name: f"{name}_x" for name in shared_cols}
    )
    right = detail.withColumnsRenamed(
        {"row_id": PAIR_IDS[1]} | {name: f"{name}_y" for name in shared_cols}
    )
    joined = salted_join(left, right, keys, *PAIR_IDS, nulls_match, hot)
    return joined.select(
        *map(quoted, dict.fromkeys([*PAIR_IDS, *keys, *joined.columns]))
    )


def distinct_listings(feed: DataFrame) -> DataFrame:
    """Drop feed rows with null keys and deduplicate the rest, keeping the first occurrence.

    Deduplicating before the join prevents m and n copies of a row from fanning out into m * n rows.
    """
    return deduplicate_rows(drop_null_keys(feed))


def merge_and_deduplicate(base: DataFrame, detail: DataFrame) -> DataFrame:
    """Join listings with non-null keys, average their ratings and drop duplicates.

    The detail feed's text columns are replaced by a SHA-256 digest until after deduplication. They make up most of
    the data, and this way they are shuffled once per listing, however many rows that listing joins to.
    """
    text_cols = [
        quoted(name)
        for name, dtype in detail.dtypes
        if dtype == "string" and name not in base.columns
    ]
    hashed = detail.withColumn(
        "_texts", F.unhex(F.sha2(F.to_json(F.struct(*text_cols)), 256))
    ).drop(*map(F.col, text_cols))
    hot_keys = find_hot_keys(
        _keys_with_content_hash(base),
        _keys_with_content_hash(detail),
        BOOK_KEY,
        "content",
        "content",
    )
    merged = merge_catalogs(
        distinct_listings(base),
        distinct_listings(hashed),
        nulls_match=False,
        hot=hot_keys,
    )
    deduplicated = deduplicate_rows(
        drop_source_ratings(merged.withColumn("rating", average_ratings())), PAIR_IDS
    ).drop("_texts")

    detail_texts = detail.select(F.col("row_id").alias(PAIR_IDS[1]), *text_cols)
    if hot_keys.rows:
        with_texts = salted_join(
            checkpoint(deduplicated), detail_texts, PAIR_IDS[1:], *PAIR_IDS
        )
    else:
        with_texts = deduplicated.join(detail_texts, PAIR_IDS[1])
    return with_texts.select(
        *map(quoted, deduplicated.drop("rating").columns), *text_cols, "rating"
    )


def clean_catalog(base: DataFrame, detail: DataFrame) -> DataFrame:
    """Merge the feeds, average their ratings, drop duplicates and rows with null keys, and fill null descriptions.

    Deduplication runs after averaging, so ratings of (4, 5) and (5, 4) are duplicates, but before filling, so a
    null description is distinct from the literal "No description". Unknown columns pass through.
    """
    base = strip_column_names(base)
    detail = strip_column_names(detail)
    require_columns(base, TABLE_SCHEMAS["catalog_base"], "the base feed")
    require_columns(detail, TABLE_SCHEMAS["catalog_detail"], "the detail feed")
    return fill_description(merge_and_deduplicate(base, detail))


def _keys_with_content_hash(feed: DataFrame) -> DataFrame:
    """Select the join keys and a content hash, so distinct listings can be counted without shuffling their text."""
    value_cols = [quoted(name) for name in feed.columns if name != "row_id"]
    return drop_null_keys(feed).select(
        *BOOK_KEY, F.xxhash64(*value_cols).alias("content")
    )


def with_row_ids(cleaned: DataFrame, start: int = 0) -> DataFrame:
    """Assign consecutive row ids to a cleaned catalog, ordered by ``PAIR_IDS``."""
    return add_row_numbers(cleaned, PAIR_IDS, "row_id", start).frame
