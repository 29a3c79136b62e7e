"""Streaming jobs that ingest delivered files and clean the base and detail feeds."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfmark.operators.cleaning import (
    clean_catalog,
    distinct_listings,
    drop_null_keys,
)
from shelfmark.operators.ordering import union_by_name
from shelfmark.sources import deliveries
from shelfmark.sources.delivery_folder import (
    find_empty_files,
    read_batch_files,
    stream_delivery_folder,
)
from shelfmark.sources.schemas import BOOK_KEY, FEED_COLUMNS
from shelfmark.sources.staging import checkpoint
from shelfmark.sources.store import Draft, Store
from shelfmark.streaming.job import StreamJob, AffectedKeys


def build_deliveries_job(files: DataFrame, store: Store) -> StreamJob:
    """Build a job that loads a stream with one row per file into ``base``, ``detail``, ``quarantine`` and ``file_log``."""
    return StreamJob(
        files,
        store,
        lambda batch, draft: _load_records(deliveries.split_into_records(batch), draft),
    )


def build_delivery_folder_job(folder: str, store: Store) -> StreamJob:
    """Build a job that loads files landing in a folder into the same tables as ``build_deliveries_job``."""

    def process_batch(batch: DataFrame, draft: Draft) -> None:
        def filter_new_files(files: DataFrame) -> DataFrame:
            return (
                files.join(draft.read("file_log"), "file_name", "left_anti")
                if "file_log" in draft
                else files
            )

        _load_records(
            read_batch_files(filter_new_files(batch)).unionByName(
                filter_new_files(find_empty_files(store.spark, folder))
            ),
            draft,
        )

    return StreamJob(stream_delivery_folder(store.spark, folder), store, process_batch)


def _load_records(records: DataFrame, draft: Draft) -> None:
    parsed = checkpoint(deliveries.parse_records(records))
    draft.append_all(
        **{
            feed: deliveries.get_valid_rows(parsed).filter(F.col("feed") == feed)
            for feed in FEED_COLUMNS
        },
        quarantine=deliveries.get_quarantined_rows(parsed),
        file_log=deliveries.build_file_log(parsed),
    )


def build_clean_catalog_job(
    base: DataFrame, detail: DataFrame, store: Store
) -> StreamJob:
    """Build a job that maintains the cleaned catalog in ``books``.

    A stream-stream join would keep unbounded state and send all rows of a key to one task. Instead, each feed's
    history is stored in a table, and the skew-resistant batch merge is rerun for the keys that a batch affects.
    """
    combined_stream = union_by_name(
        [base.selectExpr("struct(*) AS base"), detail.selectExpr("struct(*) AS detail")]
    )
    return StreamJob(combined_stream, store, _merge_feed_batch)


def _merge_feed_batch(batch: DataFrame, draft: Draft) -> None:
    rows_by_feed = {
        feed: drop_null_keys(batch.select(f"{feed}.*")) for feed in FEED_COLUMNS
    }
    affected_keys = AffectedKeys(
        draft, union_by_name(list(rows_by_feed.values())), BOOK_KEY
    )
    merged_feeds = [
        affected_keys.merge(f"{feed}_listings", rows, distinct_listings)
        for feed, rows in rows_by_feed.items()
    ]
    affected_keys.replace("books", clean_catalog(*merged_feeds))
