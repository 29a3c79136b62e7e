"""Required columns of each input table. Extra columns are allowed, and the jobs pass them through."""

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame

# A book's natural key. It is not unique: editions and duplicates share it.
BOOK_KEY = ["book_name", "author"]

# The columns displayed for each book in a recommendation list.
BOOK_CARD = ["book_name", "author", "rating"]

_LISTING_COLUMNS = {
    "book_name": "string",
    "author": "string",
    "rating": "double",
    "number_of_reviews": "bigint",
    "price": "double",
}
_DETAIL_COLUMNS = {
    "description": "string",
    "listening_time": "string",
    "ranks_and_genre": "string",
}

FEED_COLUMNS = {"base": _LISTING_COLUMNS, "detail": _LISTING_COLUMNS | _DETAIL_COLUMNS}

# Maps each column to its header in the delivered CSV files.
FEED_HEADERS = {
    "book_name": "Book Name",
    "author": "Author",
    "rating": "Rating",
    "number_of_reviews": "Number of Reviews",
    "price": "Price",
    "description": "Description",
    "listening_time": "Listening Time",
    "ranks_and_genre": "Ranks and Genre",
}

TABLE_SCHEMAS = {
    "catalog_base": {"row_id": "bigint", **FEED_COLUMNS["base"]},
    "catalog_detail": {"row_id": "bigint", **FEED_COLUMNS["detail"]},
    "feed_files": {"file_name": "string", "feed": "string", "csv_text": "string"},
    "books": {
        "row_id": "bigint",
        "book_name": "string",
        "author": "string",
        "number_of_reviews_x": "bigint",
        "price_x": "double",
        "number_of_reviews_y": "bigint",
        "price_y": "double",
        **_DETAIL_COLUMNS,
        "rating": "double",
    },
    "listing_updates": {
        "update_id": "bigint",
        **_LISTING_COLUMNS,
        "withdrawn": "boolean",
        "observed_at": "timestamp",
        "sent_at": "timestamp",
    },
    "app_requests": {
        "request_id": "bigint",
        "query_id": "bigint",
        "requested_at": "timestamp",
    },
    "reader_ratings": {
        "rating_id": "bigint",
        "reader_id": "bigint",
        "book_name": "string",
        "author": "string",
        "rating": "double",
        "rated_at": "timestamp",
    },
    "title_queries": {
        "query_id": "bigint",
        "title_pattern": "string",
        "is_literal": "boolean",
    },
    "dashboard_filters": {
        "filter_id": "bigint",
        "genre": "string",
        "min_rating": "double",
    },
    "stop_words": {"word": "string"},
    "start_centroids": {"cluster_no": "int", "term": "string", "weight": "double"},
}

# Columns that later preparation stages add to the books table.
DERIVED_COLUMNS = {
    "genre": "string",
    "combined_features": "string",
    "popularity": "double",
    "cluster": "int",
}

# Maps each required type to the stored types that may be cast to it.
_COMPATIBLE_TYPES = {
    "int": {"tinyint", "smallint", "bigint"},
    "bigint": {"tinyint", "smallint", "int"},
    "double": {"float", "tinyint", "smallint", "int", "bigint"},
    "timestamp": {"timestamp_ntz"},
}


class SchemaError(ValueError):
    """A required input column is missing or has the wrong type."""


def to_ddl(columns: Mapping[str, str]) -> str:
    return ", ".join(f"{name} {dtype}" for name, dtype in columns.items())


def require_columns(df: DataFrame, required: Iterable[str], table_name: str) -> None:
    missing = [name for name in required if name not in df.columns]
    if missing:
        raise SchemaError(
            f"{table_name} lacks the required column(s) {missing}; it has {df.columns}"
        )


def conform_to_schema(
    df: DataFrame, required: Mapping[str, str], table_name: str
) -> DataFrame:
    """Validate the names and types of the required columns, and cast compatible types to the required ones."""
    require_columns(df, required, table_name)
    actual_types = dict(df.dtypes)
    mismatched = {
        name: dtype for name, dtype in required.items() if actual_types[name] != dtype
    }
    for name, dtype in mismatched.items():
        if actual_types[name] not in _COMPATIBLE_TYPES.get(dtype, ()):
            raise SchemaError(
                f"{table_name}.{name} must be {dtype}, but is {actual_types[name]}"
            )
    if not mismatched:
        return df
    return df.withColumns(
        {name: df[name].cast(dtype) for name, dtype in mismatched.items()}
    )


def strip_column_names(df: DataFrame) -> DataFrame:
    """Trim whitespace from the column names, leaving values unchanged."""
    names = [name.strip() for name in df.columns]
    if len(set(names)) < len(names):
        raise SchemaError(f"column names repeat once trimmed: {df.columns}")
    return df if names == df.columns else df.toDF(*names)
