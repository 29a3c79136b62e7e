"""CSV-to-CSV preparation stages, for deployments that use flat files instead of tables.

A plain catalog CSV is a file or directory of files with a header and no ids. Rows are ordered by file name,
then by record position. Each stage writes this format, so the stages can run individually or as a pipeline.
On every read, empty strings and missing-value markers become null. Unknown columns pass through as strings.
The data directory is only needed for its ``stop_words``.
"""

from pyspark.sql import DataFrame, SparkSession

from shelfmark.functions.books import ALL_GENRES, GOOD_RATING
from shelfmark.operators import cleaning, features, kmeans, reports, selection, tfidf
from shelfmark.plans.inputs import DataDir, Inputs
from shelfmark.sources import deliveries
from shelfmark.sources.delivery_folder import read_feed_files
from shelfmark.sources.plain_csv import (
    sort_for_export,
    read_exported_catalog,
    read_plain_catalog,
)
from shelfmark.sources.schemas import FEED_COLUMNS, require_columns
from shelfmark.sources.staging import checkpoint, stage
from shelfmark.sources.store import Store


def clean_catalog_files(
    spark: SparkSession,
    data_dir: DataDir,
    base_csv: str,
    detail_csv: str,
    out_dir: str | None = None,
) -> DataFrame:
    """Stage 1: merge and clean two arbitrarily named feed files into the ``cleaned`` CSV and a ``quarantine`` table."""
    store = Store(spark, out_dir)
    _run_cleaning_stage(store, base_csv, detail_csv)
    return _stored(store, "cleaned")


def engineer_catalog_files(
    spark: SparkSession, data_dir: DataDir, catalog_csv: str, out_dir: str | None = None
) -> DataFrame:
    """Stage 2: add genre, combined text and popularity to a plain catalog CSV, and write the ``engineered`` CSV."""
    store = Store(spark, out_dir)
    _export_csv(
        store,
        "engineered",
        features.engineer_features(read_plain_catalog(spark, catalog_csv)),
    )
    return _stored(store, "engineered")


def cluster_catalog_files(
    spark: SparkSession,
    data_dir: DataDir,
    catalog_csv: str,
    out_dir: str | None = None,
    k: int = kmeans.CLUSTERS,
) -> DataFrame:
    """Stage 3: cluster an engineered catalog CSV by its combined text, and write the ``clustered`` CSV."""
    store = Store(spark, out_dir)
    _run_clustering_stage(
        store, read_plain_catalog(spark, catalog_csv), Inputs(spark, data_dir), k
    )
    return _stored(store, "clustered")


def prepare_catalog_files(
    spark: SparkSession,
    data_dir: DataDir,
    base_csv: str,
    detail_csv: str,
    out_dir: str | None = None,
    k: int = kmeans.CLUSTERS,
    genre: str = ALL_GENRES,
    min_rating: float = GOOD_RATING,
) -> DataFrame:
    """Run all three stages on two feed files, and write the dashboard tables for one filter setting.

    Returns the rows read back from the clustered CSV, with each record's position as ``row_id``.
    """
    store = Store(spark, out_dir)
    _run_cleaning_stage(store, base_csv, detail_csv)
    _export_csv(
        store, "engineered", features.engineer_features(_stored(store, "cleaned"))
    )
    _run_clustering_stage(
        store, _stored(store, "engineered"), Inputs(spark, data_dir), k
    )
    clustered = _stored(store, "clustered")
    filter_setting = stage(selection.create_filter_setting(spark, genre, min_rating))
    filtered_books = selection.select_book_cards(
        selection.apply_filters(features.with_genre(clustered), filter_setting),
        "row_id",
        "genre",
    )
    store.overwrite(
        **reports.dashboard_tables(clustered, filter_setting.frame),
        shown_books=filtered_books
    )
    return clustered


def _run_cleaning_stage(store: Store, base_csv: str, detail_csv: str) -> None:
    parsed = checkpoint(
        deliveries.parse_records(
            read_feed_files(store.spark, base=base_csv, detail=detail_csv)
        )
    )
    cleaned = cleaning.clean_catalog(
        *(deliveries.build_feed_table(parsed, feed) for feed in FEED_COLUMNS)
    )
    with store.commit() as txn:
        txn.overwrite("quarantine", deliveries.get_quarantined_rows(parsed))
        txn.overwrite_csv("cleaned", sort_for_export(cleaned, cleaning.PAIR_IDS))


def _run_clustering_stage(
    store: Store, engineered: DataFrame, inputs: Inputs, k: int
) -> None:
    require_columns(engineered, [tfidf.TEXT_COLUMN], "an engineered catalog")
    _export_csv(
        store, "clustered", kmeans.with_clusters(engineered, inputs.stop_words, k)
    )


def _export_csv(store: Store, name: str, catalog: DataFrame) -> None:
    with store.commit() as txn:
        txn.overwrite_csv(name, sort_for_export(catalog))


def _stored(store: Store, name: str) -> DataFrame:
    return read_exported_catalog(store.spark, *store.current().folders(name))
