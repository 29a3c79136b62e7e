"""Derived feature columns used by text models and reports."""

from pyspark.sql import DataFrame

from shelfmark.functions.books import combine_features, extract_genre, popularity
from shelfmark.operators.cleaning import drop_null_keys, fill_description
from shelfmark.sources.schemas import require_columns

_REQUIRED_COLUMNS = [
    "author",
    "description",
    "ranks_and_genre",
    "rating",
    "number_of_reviews_x",
]


def with_genre(catalog: DataFrame, default: str = "") -> DataFrame:
    return catalog.withColumn("genre", extract_genre(default=default))


def with_text(catalog: DataFrame) -> DataFrame:
    """Add ``genre`` and ``combined_features``."""
    return with_genre(catalog).withColumn("combined_features", combine_features())


def engineer_features(catalog: DataFrame) -> DataFrame:
    """Add ``genre``, ``combined_features`` and ``popularity``; all other columns pass through."""
    require_columns(catalog, _REQUIRED_COLUMNS, "the catalog")
    return with_text(catalog).withColumn("popularity", popularity())


def prepare_new_listings(detail_feed: DataFrame) -> DataFrame:
    """Drop detail feed rows with null keys, fill missing descriptions and add the catalog's text features."""
    return with_text(fill_description(drop_null_keys(detail_feed)))
