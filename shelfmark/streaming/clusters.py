"""Assign clusters to new listings as they arrive, using a fixed or an incrementally updated model.

Both jobs load their model from the store's ``vocabulary`` and ``centres`` tables, and append to
``labelled_listings``.
"""

from pyspark.sql import DataFrame

from shelfmark.operators.clusters import absorb, assign_clusters
from shelfmark.operators.features import prepare_new_listings
from shelfmark.operators.tfidf import tfidf_weights
from shelfmark.sources.staging import checkpoint, stage
from shelfmark.sources.store import Draft, Store
from shelfmark.streaming.job import StreamJob


def build_fixed_centres_job(detail: DataFrame, store: Store) -> StreamJob:
    vocabulary = stage(store.read("vocabulary"))

    def process_batch(batch: DataFrame, draft: Draft) -> None:
        listings = prepare_new_listings(batch)
        _append_labelled_listings(listings, tfidf_weights(listings, vocabulary), draft)

    return StreamJob(detail, store, process_batch)


def build_minibatch_kmeans_job(detail: DataFrame, store: Store) -> StreamJob:
    """Build a mini-batch k-means job. After each batch, every centroid is the mean of all rows ever assigned to it."""
    vocabulary = stage(store.read("vocabulary"))

    def process_batch(batch: DataFrame, draft: Draft) -> None:
        listings = prepare_new_listings(batch)
        weights = checkpoint(tfidf_weights(listings, vocabulary))
        draft.overwrite(
            "centres",
            absorb(
                draft.read("centres"),
                weights,
                _append_labelled_listings(listings, weights, draft),
            ),
        )

    return StreamJob(detail, store, process_batch)


def _append_labelled_listings(
    listings: DataFrame, weights: DataFrame, draft: Draft
) -> DataFrame:
    listing_summaries = listings.select("row_id", "book_name", "author", "genre")
    return draft.append(
        "labelled_listings",
        assign_clusters(listing_summaries, weights, draft.read("centres")),
    )
