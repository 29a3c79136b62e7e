"""Maintain a stored catalog through batch upserts and incremental updates to individual listings."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfmark.functions.books import NO_DESCRIPTION, is_hidden_gem
from shelfmark.operators.cleaning import PAIR_IDS, with_row_ids
from shelfmark.operators.joins import lookup_join
from shelfmark.operators.ordering import add_row_numbers, union_by_name, top_per_group
from shelfmark.sources.schemas import BOOK_KEY
from shelfmark.sources.staging import stage

_VALID_UPDATE_CONDITION = (
    "book_name IS NOT NULL AND author IS NOT NULL AND observed_at IS NOT NULL"
)

# Maps each catalog column to the update column that overwrites it.
_UPDATE_COLUMN_MAPPING = {
    "rating": "rating",
    "number_of_reviews_x": "number_of_reviews",
    "price_x": "price",
    "update_id": "update_id",
    "observed_at": "observed_at",
    "withdrawn": "withdrawn",
}


def next_row_id(*tables: DataFrame) -> int:
    return (
        union_by_name([table.select("row_id") for table in tables])
        .selectExpr("coalesce(max(row_id) + 1, 0)")
        .first()[0]
    )


def upsert_catalog(
    catalog: DataFrame, cleaned: DataFrame, first_new_id: int
) -> DataFrame:
    """Upsert a cleaned batch: remove all books with a matching key and append the batch's rows to the table.

    ``status`` marks each row as ``kept``, ``replaced`` or ``inserted``.
    """
    incoming = with_row_ids(cleaned, first_new_id).drop(*PAIR_IDS)
    outdated = lookup_join(
        catalog, incoming.select(*BOOK_KEY).distinct(), BOOK_KEY, "left_semi"
    )
    replaced_keys = stage(
        outdated.select(*BOOK_KEY, F.lit("replaced").alias("status")).distinct()
    )
    unchanged = lookup_join(catalog, replaced_keys, BOOK_KEY, "left_anti").withColumn(
        "status", F.lit("kept")
    )
    upserted = lookup_join(
        incoming.drop("status"), replaced_keys, BOOK_KEY, "left"
    ).fillna({"status": "inserted"})
    return union_by_name([catalog.limit(0), unchanged, upserted])


def get_valid_updates(updates: DataFrame) -> DataFrame:
    return updates.filter(_VALID_UPDATE_CONDITION)


def ignored_updates(updates: DataFrame) -> DataFrame:
    """Return the distinct updates with a null key column or a null ``observed_at``."""
    return updates.filter(f"NOT ({_VALID_UPDATE_CONDITION})").distinct()


def get_latest_updates(updates: DataFrame) -> DataFrame:
    """Return the latest valid update per key by event time, regardless of arrival order or duplicates."""
    newest_first = [F.desc("observed_at"), F.desc("update_id")]
    return top_per_group(get_valid_updates(updates), BOOK_KEY, newest_first, 1).drop(
        "rank"
    )


def with_update_columns(catalog: DataFrame) -> DataFrame:
    """Add any tracking columns used by ``apply_updates`` that are missing from the catalog.

    They are separate from ``status``, which is set by ``upsert_catalog``. Newly upserted rows have no update yet.
    """
    defaults = {
        "update_status": "'kept'",
        "update_id": "CAST(NULL AS bigint)",
        "observed_at": "CAST(NULL AS timestamp)",
        "withdrawn": "false",
    }
    missing_columns = (
        f"{value} AS {name}"
        for name, value in defaults.items()
        if name not in catalog.columns
    )
    return catalog.selectExpr("*", *missing_columns).fillna({"update_status": "kept"})


def with_withdrawn(catalog: DataFrame, withdrawn: DataFrame) -> DataFrame:
    """Add previously withdrawn books, except those that a later batch has relisted."""
    relisted = lookup_join(
        catalog, withdrawn.select(*BOOK_KEY).distinct(), BOOK_KEY, "left_semi"
    )
    return union_by_name(
        [
            catalog,
            lookup_join(
                withdrawn, relisted.select(*BOOK_KEY).distinct(), BOOK_KEY, "left_anti"
            ),
        ]
    )


def apply_updates(catalog: DataFrame, updates: DataFrame) -> DataFrame:
    """Apply the latest update to each book and insert new listings.

    Withdrawals are soft deletes, and each book records its last applied update. As a result, stale late-arriving
    updates are ignored, a relisted book keeps its description, and updates can be split into arbitrary batches.
    """
    aliases = {name: f"_new_{name}" for name in _UPDATE_COLUMN_MAPPING}
    latest = stage(
        get_latest_updates(updates).selectExpr(
            *BOOK_KEY,
            *(
                f"{source} AS {aliases[name]}"
                for name, source in _UPDATE_COLUMN_MAPPING.items()
            ),
        )
    )
    is_newer = """_new_update_id IS NOT NULL AND (update_id IS NULL OR _new_observed_at > observed_at
                  OR (_new_observed_at = observed_at AND _new_update_id > update_id))"""
    update_exprs = {
        name: f"IF({is_newer}, {alias}, {name})" for name, alias in aliases.items()
    }
    update_exprs["update_status"] = (
        f"IF({is_newer} AND update_status = 'kept', 'updated', update_status)"
    )
    updated = (
        lookup_join(catalog, latest, BOOK_KEY, "left")
        .withColumns(
            {name: F.expr(expression) for name, expression in update_exprs.items()}
        )
        .drop(*aliases.values())
    )

    existing_keys = (
        lookup_join(catalog, latest, BOOK_KEY, "left_semi").select(*BOOK_KEY).distinct()
    )
    new_listings = latest.frame.join(existing_keys, BOOK_KEY, "left_anti").toDF(
        *BOOK_KEY, *aliases
    )
    inserted = add_row_numbers(
        new_listings, ["update_id"], "row_id", next_row_id(catalog)
    ).frame.withColumns(
        {"description": F.lit(NO_DESCRIPTION), "update_status": F.lit("inserted")}
    )
    return union_by_name([catalog.limit(0), updated, inserted])


def gem_states(updates: DataFrame) -> DataFrame:
    """Flag whether the listing qualifies as a hidden gem at each valid update."""
    is_gem = F.coalesce(
        is_hidden_gem(reviews="number_of_reviews") & ~F.col("withdrawn"), F.lit(False)
    )
    return get_valid_updates(updates).select(
        "update_id", *BOOK_KEY, "observed_at", is_gem.alias("is_gem")
    )


def gem_changes(states: DataFrame) -> DataFrame:
    """Return the updates where a listing ``entered`` or ``left`` the hidden gems, given deduplicated ``gem_states``.

    Each update is self-joined to its predecessor by row number. A window partitioned by listing would be equivalent
    but prone to skew, as it puts the entire history of a hot key into one task.
    """
    timeline = add_row_numbers(
        states, [*BOOK_KEY, "observed_at", "update_id"], "place"
    ).frame
    previous_gems = timeline.filter("is_gem").selectExpr(
        *BOOK_KEY, "place + 1 AS place", "true AS was_gem"
    )
    return (
        timeline.join(previous_gems, [*BOOK_KEY, "place"], "left")
        .filter("is_gem <> coalesce(was_gem, false)")
        .selectExpr(
            "update_id",
            *BOOK_KEY,
            "observed_at",
            "IF(is_gem, 'entered', 'left') AS change",
        )
    )
