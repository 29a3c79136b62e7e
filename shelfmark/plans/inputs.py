"""Job input tables and the derived DataFrames shared by multiple jobs."""

import logging
import os
from collections.abc import Sequence
from functools import cached_property

from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import DataFrame, SparkSession

from shelfmark.operators import tfidf
from shelfmark.operators.cleaning import PAIR_IDS, with_row_ids
from shelfmark.operators.clusters import assign_clusters
from shelfmark.operators.features import (
    engineer_features,
    prepare_new_listings,
    with_genre,
)
from shelfmark.operators.recommend import (
    CLUSTER_LIST_LENGTH,
    Recommender,
    assign_required_clusters,
)
from shelfmark.operators.search import resolve_seeds, create_title_query
from shelfmark.operators.selection import create_filter_setting
from shelfmark.sources.plain_csv import read_plain_catalog
from shelfmark.sources.staging import checkpoint, run_concurrently
from shelfmark.sources.store import Store, Version
from shelfmark.sources.tables import (
    validate_input_table,
    create_literal_table,
    stream_table,
    table_path,
)

DataDir = str | Sequence[str]


def _is_csv(path: str) -> bool:
    return path.lower().endswith(".csv")


class Inputs:
    """Loads each input table from the first data directory that contains it.

    To chain jobs, pass the ``out_dir`` of an upstream job as a data directory. Cluster labels and term
    weights stored with the books are then reused instead of recomputed.
    A path ending in ``.csv`` can be passed instead of a directory to load ``books`` from a plain catalog CSV.
    """

    def __init__(self, spark: SparkSession, data_dir: DataDir):
        self._spark = spark
        self._folders = (
            [str(data_dir)]
            if isinstance(data_dir, (str, os.PathLike))
            else list(map(str, data_dir))
        )

    def _find(self, name: str) -> str | Version:
        for path in self._folders:
            if _is_csv(path):
                if name == "books":
                    return path
                continue
            store = Store(self._spark, path)
            if store.holds_file(f"{name}.parquet"):
                return path
            if name in (version := store.current()):
                return version
        raise FileNotFoundError(
            f"there is no table {name!r} in {', '.join(self._folders)}"
        )

    def _read(self, name: str, source: str | Version) -> DataFrame:
        if isinstance(source, Version):
            return source.read(name)
        if _is_csv(source):
            return read_plain_catalog(self._spark, source)
        return self._spark.read.parquet(table_path(source, name))

    def table(self, name: str) -> DataFrame:
        return validate_input_table(self._read(name, self._find(name)), name)

    def stream(self, name: str) -> DataFrame:
        source = self._find(name)
        if isinstance(source, Version):
            raise ValueError(
                f"{name!r} is a stored result, and only a folder of files can be followed as a stream"
            )
        return stream_table(self._spark, source, name)

    @cached_property
    def _home_of_books(self) -> str | Version:
        return self._find("books")

    @cached_property
    def books(self) -> DataFrame:
        books = self._read("books", self._home_of_books)
        needs_row_ids = "row_id" not in books.columns and set(PAIR_IDS) <= set(
            books.columns
        )
        return validate_input_table(
            with_row_ids(books) if needs_row_ids else books, "books"
        )

    @cached_property
    def books_with_genre(self) -> DataFrame:
        return with_genre(self.books)

    @cached_property
    def engineered(self) -> DataFrame:
        return engineer_features(self.books)

    @cached_property
    def feeds(self) -> tuple[DataFrame, DataFrame]:
        return self.table("catalog_base"), self.table("catalog_detail")

    @cached_property
    def new_listings(self) -> DataFrame:
        return prepare_new_listings(self.table("catalog_detail"))

    @cached_property
    def stop_words(self) -> DataFrame:
        """The ``stop_words`` table, falling back to Spark's default English stop words."""
        try:
            return self.table("stop_words")
        except FileNotFoundError as exc:
            logging.getLogger(__name__).warning(
                "%s; using Spark's English stop words", exc
            )
            return create_literal_table(
                self._spark,
                zip(StopWordsRemover.loadDefaultStopWords("english")),
                "word string",
            )

    @cached_property
    def centres(self) -> DataFrame:
        return self.table("start_centroids").selectExpr(
            "cluster_no AS cluster", "term", "weight"
        )

    @cached_property
    def vocabulary(self) -> DataFrame:
        return tfidf.fit_vocabulary(self.engineered, self.stop_words)

    @cached_property
    def _stored_weights(self) -> DataFrame | None:
        source = self._home_of_books
        has_current_weights = isinstance(source, Version) and source.written_together(
            "books", "term_weights"
        )
        return source.read("term_weights") if has_current_weights else None

    @cached_property
    def weights(self) -> DataFrame:
        """The books' TF-IDF weights in long format. Unless stored, they are recomputed by each query plan."""
        return self._stored_weights or tfidf.tfidf_weights(
            self.engineered, self.vocabulary
        )

    @cached_property
    def shared_weights(self) -> DataFrame:
        """``weights``, materialized once for jobs that read them multiple times."""
        return self._stored_weights or checkpoint(self.weights)

    @cached_property
    def vectors(self) -> tfidf.Vectors:
        return tfidf.fit_vectors(self.engineered, self.stop_words)

    def labels(self, weights: DataFrame | tfidf.Vectors) -> DataFrame:
        """Return the existing ``cluster`` labels if present, otherwise assign each book to its nearest centroid."""
        if "cluster" in self.books.columns:
            return self.books.select("row_id", "cluster")
        centroids, term_col = self.centres, "term"
        if isinstance(weights, tfidf.Vectors):
            # There are far fewer centroids than books, so map them to term ids to avoid shuffling the vectors.
            centroids = checkpoint(
                centroids.join(
                    weights.vocabulary.frame.select("term", "term_id"), "term", "left"
                )
            )
            weights = tfidf.postings(weights.frame)
            term_col = "term_id"
        return checkpoint(
            assign_clusters(
                self.books.select("row_id"), weights, centroids, term_col
            ).drop("sq_distance")
        )

    def queries(self, title: str | None = None, literal: bool = False) -> DataFrame:
        return (
            self.table("title_queries")
            if title is None
            else create_title_query(self._spark, title, not literal)
        )

    def filters(
        self, genre: str | None = None, min_rating: float | None = None
    ) -> DataFrame:
        """Return the ``dashboard_filters`` table, or a single filter row if either argument is provided."""
        overrides = {
            name: value
            for name, value in (("genre", genre), ("min_rating", min_rating))
            if value is not None
        }
        return (
            create_filter_setting(self._spark, **overrides)
            if overrides
            else self.table("dashboard_filters")
        )

    def content_recommender(
        self, title: str | None = None, literal: bool = False
    ) -> Recommender:
        return Recommender(self.books, self.queries(title, literal), self.weights)

    def hybrid_recommender(
        self, title: str | None = None, literal: bool = False, n: int = 5
    ) -> Recommender:
        """Build a top-``n`` recommender. Only the required books are labelled, so cluster sizes are partial."""
        books = self.books
        queries = self.queries(title, literal)
        seeds, weights = run_concurrently(
            self._spark, lambda: resolve_seeds(books, queries), lambda: self.weights
        )
        if "cluster" in books.columns:
            return Recommender(books, seeds, weights, books)
        list_length = max(n, CLUSTER_LIST_LENGTH)
        return Recommender(
            books,
            seeds,
            weights,
            lambda: assign_required_clusters(
                books, seeds, weights, self.centres, list_length
            ),
        )
