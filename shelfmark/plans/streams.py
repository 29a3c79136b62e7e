"""Streaming jobs over append-only file sources.

Each run processes the files added since the last run with the same ``out_dir`` and returns the stored result.
To run a job continuously instead, call ``start`` on the underlying ``shelfmark.streaming`` job.
"""

from pyspark.sql import DataFrame, SparkSession

from shelfmark.operators import search, tfidf
from shelfmark.operators.clusters import absorb, assign_clusters
from shelfmark.plans.inputs import DataDir, Inputs
from shelfmark.sources.schemas import BOOK_CARD
from shelfmark.sources.staging import checkpoint
from shelfmark.sources.store import Store
from shelfmark.streaming import clusters, feeds, listings, requests


def stream_feed_files(
    spark: SparkSession,
    data_dir: DataDir,
    out_dir: str | None = None,
    csv_dir: str | None = None,
) -> DataFrame:
    """Load valid records and quarantine invalid ones as files arrive in ``feed_files``, or in ``csv_dir`` if set."""
    store = Store(spark, out_dir)
    if csv_dir:
        return feeds.build_delivery_folder_job(csv_dir, store).drain().read("file_log")
    return (
        feeds.build_deliveries_job(Inputs(spark, data_dir).stream("feed_files"), store)
        .drain()
        .read("file_log")
    )


def stream_clean_catalog(
    spark: SparkSession, data_dir: DataDir, out_dir: str | None = None
) -> DataFrame:
    """Incrementally update the cleaned catalog from both feed streams."""
    inputs = Inputs(spark, data_dir)
    job = feeds.build_clean_catalog_job(
        inputs.stream("catalog_base"),
        inputs.stream("catalog_detail"),
        Store(spark, out_dir),
    )
    return job.drain().read("books")


def stream_listing_updates(
    spark: SparkSession, data_dir: DataDir, out_dir: str | None = None
) -> DataFrame:
    """Maintain the table of current listings, handling late and duplicate updates."""
    updates = Inputs(spark, data_dir).stream("listing_updates")
    return (
        listings.build_listing_updates_job(updates, Store(spark, out_dir))
        .drain()
        .read("listings")
    )


def stream_hidden_gems(
    spark: SparkSession, data_dir: DataDir, out_dir: str | None = None
) -> DataFrame:
    """Track changes in each listing's hidden gem status."""
    updates = Inputs(spark, data_dir).stream("listing_updates")
    return (
        listings.build_hidden_gems_job(updates, Store(spark, out_dir))
        .drain()
        .read("gem_changes")
    )


def stream_genre_stats(
    spark: SparkSession, data_dir: DataDir, out_dir: str | None = None
) -> DataFrame:
    """Incrementally update the dashboard's per-genre statistics as books arrive."""
    books = Inputs(spark, data_dir).stream("books")
    return (
        listings.build_genre_stats_job(books, Store(spark, out_dir))
        .drain()
        .read("genre_stats")
    )


def stream_assign_clusters(
    spark: SparkSession, data_dir: DataDir, out_dir: str | None = None
) -> DataFrame:
    """Assign a genre and a cluster to incoming listings, using a model frozen on the first run."""
    inputs = Inputs(spark, data_dir)
    store = Store(spark, out_dir)
    if "centres" not in store.current():
        store.overwrite(vocabulary=inputs.vocabulary, centres=inputs.centres)
    return (
        clusters.build_fixed_centres_job(inputs.stream("catalog_detail"), store)
        .drain()
        .read("labelled_listings")
    )


def stream_kmeans(
    spark: SparkSession, data_dir: DataDir, out_dir: str | None = None
) -> DataFrame:
    """Incrementally update the centroids from incoming listings with mini-batch k-means, and return them.

    The first run moves each initial centroid to the mean of the books assigned to it.
    """
    inputs = Inputs(spark, data_dir)
    store = Store(spark, out_dir)
    if "centres" not in store.current():
        with store.commit() as txn:
            vocabulary = txn.overwrite("vocabulary", inputs.vocabulary)
            weights = checkpoint(tfidf.tfidf_weights(inputs.engineered, vocabulary))
            labels = checkpoint(
                assign_clusters(inputs.books.select("row_id"), weights, inputs.centres)
            )
            txn.overwrite(
                "centres",
                absorb(
                    inputs.centres.selectExpr("*", "0L AS cluster_size"),
                    weights,
                    labels,
                ),
            )
    centroids = (
        clusters.build_minibatch_kmeans_job(inputs.stream("catalog_detail"), store)
        .drain()
        .read("centres")
    )
    return centroids.filter("term IS NOT NULL").withColumnRenamed(
        "cluster_size", "n_books"
    )


def stream_recommendations(
    spark: SparkSession, data_dir: DataDir, out_dir: str | None = None
) -> DataFrame:
    """Serve each request once, using the hybrid recommendations that the first run writes to ``lists``."""
    inputs = Inputs(spark, data_dir)
    store = Store(spark, out_dir)
    if "lists" not in store.current():
        store.overwrite(
            lists=inputs.hybrid_recommender()
            .hybrid()
            .select("query_id", "rank", "row_id", *BOOK_CARD)
        )
    return (
        requests.build_requests_job(
            inputs.stream("app_requests"), store.read("lists"), store
        )
        .drain()
        .read("answers")
    )


def stream_request_counts(
    spark: SparkSession, data_dir: DataDir, out_dir: str | None = None
) -> DataFrame:
    """Count requests per title query and hour, and identify queries with no match in the catalog."""
    inputs = Inputs(spark, data_dir)
    seeds = search.resolve_seeds(inputs.books, inputs.queries())
    job = requests.build_request_counts_job(
        inputs.stream("app_requests"), seeds, Store(spark, out_dir)
    )
    return job.drain().read("request_counts")
