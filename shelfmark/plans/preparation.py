"""Pipeline that builds the clustered catalog from raw feeds. Each stage writes its result to ``books``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfmark.operators import cleaning, features, kmeans, tfidf
from shelfmark.plans.inputs import DataDir, Inputs
from shelfmark.sources.schemas import BOOK_CARD
from shelfmark.sources.store import Store
from shelfmark.sources.tables import fingerprint


def merge_catalogs(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Join the two feeds on title and author using null-safe equality, without cleaning them."""
    return cleaning.merge_catalogs(*Inputs(spark, data_dir).feeds)


def dedupe_rows(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Deduplicate the detail feed, keeping each listing's first occurrence and its count in ``n_copies``."""
    return cleaning.deduplicate_rows(
        Inputs(spark, data_dir).table("catalog_detail"), count_as="n_copies"
    )


def clean_catalog(
    spark: SparkSession, data_dir: DataDir, out_dir: str | None = None
) -> DataFrame:
    """Stage 1: join the feeds, combine their ratings, and drop duplicates and rows with missing keys."""
    cleaned_df = cleaning.clean_catalog(*Inputs(spark, data_dir).feeds)
    return Store(spark, out_dir).overwrite(books=cleaned_df).read("books")


def engineer_features(
    spark: SparkSession, data_dir: DataDir, out_dir: str | None = None
) -> DataFrame:
    """Stage 2: add genre, combined text and popularity to every book."""
    return (
        Store(spark, out_dir)
        .overwrite(books=Inputs(spark, data_dir).engineered)
        .read("books")
    )


def cluster_catalog(
    spark: SparkSession,
    data_dir: DataDir,
    out_dir: str | None = None,
    k: int = kmeans.CLUSTERS,
    seed: int = kmeans.SEED,
    tolerance: float = kmeans.TOLERANCE,
) -> DataFrame:
    """Stage 3: cluster the books by running k-means on their text features."""
    inputs = Inputs(spark, data_dir)
    clustered_df = kmeans.with_clusters(
        inputs.engineered, inputs.stop_words, k, seed, tolerance
    )
    books = Store(spark, out_dir).overwrite(books=clustered_df).read("books")
    return books.select("row_id", "book_name", "author", "cluster")


def prepare_catalog(
    spark: SparkSession,
    data_dir: DataDir,
    out_dir: str | None = None,
    k: int = kmeans.CLUSTERS,
    seed: int = kmeans.SEED,
    tolerance: float = kmeans.TOLERANCE,
) -> DataFrame:
    """Run all three stages as a resumable pipeline, writing ``cleaned``, ``engineered`` and ``books``.

    Each stage is committed with a fingerprint of its inputs and parameters. A stage reruns only if that
    fingerprint is missing (the stage never completed) or differs (its inputs or parameters changed).
    """
    inputs = Inputs(spark, data_dir)
    store = Store(spark, out_dir)
    feeds_fingerprint = fingerprint(*inputs.feeds)
    model_fingerprint = f"{feeds_fingerprint} {fingerprint(inputs.stop_words)} k={k} seed={seed} tolerance={tolerance}"
    stages = [
        (
            "cleaned",
            feeds_fingerprint,
            lambda: cleaning.with_row_ids(cleaning.clean_catalog(*inputs.feeds)),
        ),
        (
            "engineered",
            feeds_fingerprint,
            lambda: features.engineer_features(store.read("cleaned")),
        ),
        (
            "books",
            model_fingerprint,
            lambda: kmeans.with_clusters(
                store.read("engineered"), inputs.stop_words, k, seed, tolerance
            ),
        ),
    ]
    for table_name, input_fingerprint, build_table in stages:
        metadata_key = f"{table_name} made from"
        if store.current().notes.get(metadata_key) != input_fingerprint:
            with store.commit(**{metadata_key: input_fingerprint}) as txn:
                txn.overwrite(table_name, build_table())
    return store.read("books").select(
        *cleaning.PAIR_IDS,
        *BOOK_CARD,
        "genre",
        "combined_features",
        "popularity",
        "cluster",
    )


def publish_clustered_catalog(
    spark: SparkSession, data_dir: DataDir, out_dir: str | None = None
) -> DataFrame:
    """Publish ``books`` (partitioned by cluster), ``vocabulary`` and ``term_weights`` as a single version.

    Recommenders reading from ``out_dir`` can then skip fitting. The job is idempotent: republishing the
    same input writes nothing. Returns per-cluster statistics for the published data.
    """
    inputs = Inputs(spark, data_dir)
    store = Store(spark, out_dir)
    model_dfs = [] if "cluster" in inputs.books.columns else [inputs.centres]
    input_fingerprint = fingerprint(inputs.books, inputs.stop_words, *model_dfs)
    if not store.current().was_made_from(input_fingerprint):
        with store.commit(made_from=input_fingerprint) as txn:
            vocabulary = txn.overwrite("vocabulary", inputs.vocabulary)
            weights = txn.overwrite(
                "term_weights", tfidf.tfidf_weights(inputs.engineered, vocabulary)
            )
            labelled_df = inputs.engineered.drop("cluster").join(
                inputs.labels(weights), "row_id"
            )
            written_count = txn.overwrite(
                "books", labelled_df, partition_by=["cluster"]
            ).count()
            if written_count != (expected_count := inputs.books.count()):
                raise RuntimeError(
                    f"{written_count} of {expected_count} books were written, so nothing is published"
                )

    books = store.read("books")
    weight_counts = (
        store.read("term_weights")
        .groupBy("row_id")
        .agg(F.count("*").alias("n_weights"))
    )
    return (
        books.join(weight_counts, "row_id", "left")
        .groupBy("cluster")
        .agg(
            F.count("*").alias("n_books"),
            F.count("rating").alias("n_rated"),
            F.expr("coalesce(sum(n_weights), 0) AS n_weights"),
            F.min("row_id").alias("first_row_id"),
        )
    )
