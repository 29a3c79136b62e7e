"""Streaming jobs that apply listing updates and maintain book statistics."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfmark.functions.books import GOOD_RATING, is_hidden_gem
from shelfmark.operators.features import with_genre
from shelfmark.operators.maintenance import (
    gem_changes,
    gem_states,
    ignored_updates,
    get_latest_updates,
)
from shelfmark.operators.ordering import union_by_name
from shelfmark.sources.schemas import BOOK_KEY
from shelfmark.sources.staging import checkpoint
from shelfmark.sources.store import Draft, Store
from shelfmark.streaming.job import StreamJob, AffectedKeys

_LISTING_COLUMNS = [
    *BOOK_KEY,
    "rating",
    "number_of_reviews",
    "price",
    "update_id",
    "observed_at",
]
_WITHDRAWAL_COLUMNS = [*BOOK_KEY, "update_id", "observed_at", "withdrawn"]


def build_listing_updates_job(updates: DataFrame, store: Store) -> StreamJob:
    """Build a job that upserts the latest values into ``listings`` and stores invalid updates in ``ignored_updates``.

    A withdrawn listing moves to ``withdrawals`` as a tombstone, so that a late-arriving older update cannot restore it.
    """

    def process_batch(batch: DataFrame, draft: Draft) -> None:
        new_updates = checkpoint(get_latest_updates(batch))
        affected_keys = AffectedKeys(draft, new_updates, BOOK_KEY)
        stored_updates = (
            affected_keys.stored(name, new_updates)
            for name in ("listings", "withdrawals")
        )
        latest_updates = checkpoint(
            get_latest_updates(union_by_name([new_updates, *stored_updates]))
        )
        affected_keys.replace(
            "listings",
            latest_updates.filter("withdrawn IS NOT TRUE").select(*_LISTING_COLUMNS),
        )
        affected_keys.replace(
            "withdrawals",
            latest_updates.filter("withdrawn").select(*_WITHDRAWAL_COLUMNS),
        )

        invalid_updates = ignored_updates(batch)
        AffectedKeys(draft, invalid_updates, ["update_id"]).merge(
            "ignored_updates", invalid_updates, lambda df: df.distinct()
        )

    return StreamJob(updates, store, process_batch)


def build_hidden_gems_job(updates: DataFrame, store: Store) -> StreamJob:
    """Build a job that records in ``gem_changes`` when listings gain or lose hidden-gem status.

    A late update can fall anywhere in a listing's history, so each affected listing's history is replayed.
    """

    def process_batch(batch: DataFrame, draft: Draft) -> None:
        new_states = gem_states(batch)
        affected_keys = AffectedKeys(draft, new_states, BOOK_KEY)
        affected_keys.replace(
            "gem_changes",
            gem_changes(
                affected_keys.merge("gem_states", new_states, lambda df: df.distinct())
            ),
        )

    return StreamJob(updates, store, process_batch)


def build_genre_stats_job(books: DataFrame, store: Store) -> StreamJob:
    """Build a job that maintains the dashboard's per-genre statistics in ``genre_stats``."""
    genre_stats = (
        with_genre(books)
        .groupBy("genre")
        .agg(
            F.count("*").alias("n_books"),
            F.count_if(F.col("rating") >= GOOD_RATING).alias("n_shown"),
            F.count_if(is_hidden_gem()).alias("n_gems"),
            F.avg("rating").alias("mean_rating"),
        )
    )

    def process_batch(batch: DataFrame, draft: Draft) -> None:
        updated_stats = checkpoint(batch)
        AffectedKeys(draft, updated_stats, ["genre"]).replace(
            "genre_stats", updated_stats
        )

    return StreamJob(genre_stats, store, process_batch, output_mode="update")
