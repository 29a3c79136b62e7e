"""Catalog update jobs. The first run copies ``books`` into ``out_dir``; later runs update that copy."""

from pyspark.sql import DataFrame, SparkSession

from shelfmark.operators import cleaning, maintenance
from shelfmark.plans.inputs import DataDir, Inputs
from shelfmark.sources.schemas import DERIVED_COLUMNS
from shelfmark.sources.staging import checkpoint
from shelfmark.sources.store import Store, Version
from shelfmark.sources.tables import fingerprint


def _catalog(version: Version, inputs: Inputs) -> DataFrame:
    """Load the catalog without derived columns, which updates make stale. Later preparation stages recompute them."""
    return (version.read("books") if "books" in version else inputs.books).drop(
        *DERIVED_COLUMNS
    )


def upsert_catalog(
    spark: SparkSession, data_dir: DataDir, out_dir: str | None = None
) -> DataFrame:
    """Clean the delivered feeds and upsert them into the catalog, skipping deliveries already applied."""
    inputs = Inputs(spark, data_dir)
    store = Store(spark, out_dir)
    version = store.current()
    delivery_fingerprint = fingerprint(*inputs.feeds)
    applied_fingerprints = version.notes.get("deliveries", [])
    if delivery_fingerprint not in applied_fingerprints:
        catalog = _catalog(version, inputs)
        withdrawn_dfs = (
            [version.read("withdrawn_books")] if "withdrawn_books" in version else []
        )
        first_new_id = maintenance.next_row_id(catalog, *withdrawn_dfs)
        cleaned_df = cleaning.clean_catalog(*inputs.feeds)
        with store.commit(
            deliveries=[*applied_fingerprints, delivery_fingerprint]
        ) as txn:
            txn.overwrite(
                "books", maintenance.upsert_catalog(catalog, cleaned_df, first_new_id)
            )
    return store.read("books")


def apply_listing_updates(
    spark: SparkSession, data_dir: DataDir, out_dir: str | None = None
) -> DataFrame:
    """Merge the latest change for each listing into the catalog as an update, insert or soft delete.

    Withdrawn books move to ``withdrawn_books`` and can be restored by a newer update. Updates missing
    a key or a timestamp are written to ``ignored_updates``.
    """
    inputs = Inputs(spark, data_dir)
    store = Store(spark, out_dir)
    version = store.current()
    updates = inputs.table("listing_updates")
    catalog = maintenance.with_update_columns(_catalog(version, inputs))
    updates_to_validate = updates
    if "withdrawn_books" in version:
        catalog = maintenance.with_withdrawn(catalog, version.read("withdrawn_books"))
        updates_to_validate = updates.unionByName(
            version.read("ignored_updates"), allowMissingColumns=True
        )
    merged_df = checkpoint(maintenance.apply_updates(catalog, updates))
    books = store.overwrite(
        books=merged_df.filter("NOT withdrawn").drop("withdrawn"),
        withdrawn_books=merged_df.filter("withdrawn"),
        ignored_updates=maintenance.ignored_updates(updates_to_validate),
    ).read("books")
    return books.selectExpr(
        "update_status AS status",
        "IF(update_status = 'inserted', coalesce(update_id, row_id), row_id) AS source_id",
        "book_name",
        "author",
        "rating",
        "number_of_reviews_x",
        "price_x",
        "observed_at",
    )
