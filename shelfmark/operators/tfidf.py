"""TF-IDF vocabulary fitting and document vectorization.

A document is a row with a ``row_id`` and a text column. Weights come in two formats: long format (``row_id``,
``term``, ``weight``) for joins and aggregations, and array format (two arrays per row) for computation within tasks.
The vocabulary has no size limit and does not use feature hashing, so terms never collide.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfmark.functions.text import terms
from shelfmark.operators.joins import (
    lookup_join,
    lookup_join_preserving_partitions,
    ensure_parallelism,
)
from shelfmark.operators.ordering import add_row_numbers, union_by_name
from shelfmark.sources.staging import Staged, stage

TEXT_COLUMN = "combined_features"
VECTOR_COLUMNS = ["row_id", "term_ids", "weights"]


@dataclass(frozen=True)
class Vectors:
    """L2-normalized vectors (``row_id``, ``term_ids``, ``weights``). Documents with no terms have empty arrays.

    Term ids are zero-based, assigned by descending document frequency, and sorted ascending within each document.
    """

    table: Staged
    vocabulary: Staged

    @property
    def frame(self) -> DataFrame:
        return self.table.frame


def _count_all_terms(documents: DataFrame, text_column: str) -> DataFrame:
    """Return term counts (``row_id``, ``term``, ``n``), including stop words. Counting sorted runs avoids a shuffle."""
    run_ends = "filter(sequence(0, array_size(terms) - 1), i -> NOT get(terms, i) <=> get(terms, i + 1))"
    return (
        documents.select("row_id", F.sort_array(terms(text_column)).alias("terms"))
        .selectExpr("*", f"{run_ends} AS ends")
        # A non-outer explode would make Spark tokenize each document again to filter out the empty ones.
        .selectExpr("*", "posexplode_outer(ends) AS (run, last)")
        .filter("run IS NOT NULL")
        .selectExpr(
            "row_id",
            "get(terms, last) AS term",
            "last - coalesce(get(ends, run - 1), -1L) AS n",
        )
    )


def term_counts(
    documents: DataFrame, stop_words: DataFrame, text_column: str = TEXT_COLUMN
) -> DataFrame:
    stop_terms = stop_words.selectExpr("word AS term")
    return lookup_join(
        _count_all_terms(ensure_parallelism(documents), text_column),
        stop_terms,
        ["term"],
        "left_anti",
    ).select("row_id", "term", "n")


def document_frequencies(
    documents: DataFrame, stop_words: DataFrame, text_column: str = TEXT_COLUMN
) -> DataFrame:
    document_terms = ensure_parallelism(documents).select(
        F.explode(F.array_distinct(terms(text_column))).alias("term")
    )
    frequencies = document_terms.groupBy("term").agg(F.count("*").alias("doc_freq"))
    return frequencies.join(stop_words.selectExpr("word AS term"), "term", "left_anti")


def with_idf(frequencies: DataFrame, n_documents: Column | int) -> DataFrame:
    """Add the smoothed inverse document frequency. A term in every document gets 1, not 0 as in MLlib."""
    return frequencies.withColumn(
        "idf", F.log((F.lit(n_documents) + 1) / (F.col("doc_freq") + 1)) + 1
    )


def fit_vocabulary(
    documents: DataFrame, stop_words: DataFrame, text_column: str = TEXT_COLUMN
) -> DataFrame:
    """Build the vocabulary (``term``, ``doc_freq``, ``idf``). The corpus size includes documents with no terms."""
    return with_idf(
        document_frequencies(documents, stop_words, text_column),
        documents.selectExpr("count(*)").scalar(),
    )


def extend_vocabulary(
    vocabulary: DataFrame, new_frequencies: DataFrame, n_documents: int
) -> DataFrame:
    """Merge new document frequencies into the vocabulary. ``n_documents`` includes existing and new documents."""
    existing = vocabulary.selectExpr("term", "doc_freq AS old_doc_freq", "doc_freq")
    incoming = new_frequencies.selectExpr("term", "0L AS old_doc_freq", "doc_freq")
    sum_exprs = [F.sum(name).alias(name) for name in ("old_doc_freq", "doc_freq")]
    return with_idf(
        existing.unionByName(incoming).groupBy("term").agg(*sum_exprs), n_documents
    )


def _compute_raw_weights(
    documents: DataFrame, vocabulary: Staged, text_column: str
) -> DataFrame:
    """Compute unnormalized TF-IDF (count times IDF) for each document and in-vocabulary term.

    Documents are repartitioned by ``row_id`` first. The raw text is much smaller than the exploded terms,
    and per-document aggregations then need no further shuffle.
    """
    counts = _count_all_terms(
        documents.select("row_id", text_column).repartition("row_id"), text_column
    )
    frequency_column = "doc_freq" if "doc_freq" in vocabulary.frame.columns else None
    return lookup_join_preserving_partitions(
        counts, vocabulary, ["term"], load=frequency_column
    ).withColumn("raw", F.expr("n * idf"))


def tfidf_weights(
    documents: DataFrame, vocabulary: DataFrame | Staged, text_column: str = TEXT_COLUMN
) -> DataFrame:
    """Return L2-normalized weights in long format. Out-of-vocabulary terms are dropped before normalization."""
    l2_norm = F.sqrt(F.sum(F.expr("raw * raw")).over(Window.partitionBy("row_id")))
    raw_weights = _compute_raw_weights(documents, stage(vocabulary), text_column)
    return raw_weights.select(
        "row_id", "term", (F.col("raw") / l2_norm).alias("weight")
    )


def fit_weights(
    documents: DataFrame, stop_words: DataFrame, text_column: str = TEXT_COLUMN
) -> DataFrame:
    return tfidf_weights(
        documents, fit_vocabulary(documents, stop_words, text_column), text_column
    )


def assign_term_ids(vocabulary: DataFrame) -> Staged:
    return add_row_numbers(vocabulary, [F.desc("doc_freq"), "term"], "term_id")


def tfidf_vectors(
    documents: DataFrame, vocabulary: Staged, text_column: str = TEXT_COLUMN
) -> Vectors:
    """Return L2-normalized weights in array format, using a vocabulary from ``assign_term_ids``.

    Norms are accumulated in term order, so identical texts produce bitwise-identical vectors.
    """
    all_row_ids = documents.select("row_id").repartition("row_id")
    vectors = (
        union_by_name(
            [
                _compute_raw_weights(documents, vocabulary, text_column).select(
                    "row_id", "term_id", "raw"
                ),
                all_row_ids,
            ]
        )
        .groupBy("row_id")
        .agg(
            F.expr(
                "sort_array(collect_list(IF(raw IS NULL, NULL, struct(term_id, raw)))) AS entries"
            )
        )
        .selectExpr("row_id", "entries.term_id AS term_ids", "entries.raw AS raw")
        .selectExpr(
            "row_id",
            "term_ids",
            """aggregate(raw, 0D, (total, value) -> total + value * value,
                         total -> transform(raw, value -> value / sqrt(total))) AS weights""",
        )
    )
    return Vectors(stage(vectors), vocabulary)


def fit_vectors(
    documents: DataFrame, stop_words: DataFrame, text_column: str = TEXT_COLUMN
) -> Vectors:
    return tfidf_vectors(
        documents,
        assign_term_ids(fit_vocabulary(documents, stop_words, text_column)),
        text_column,
    )


def postings(vectors: DataFrame, *extra_columns: str) -> DataFrame:
    """Explode array-format vectors into long format: ``row_id``, ``term_id`` and ``weight``."""
    return vectors.selectExpr(
        "row_id",
        *extra_columns,
        "inline(arrays_zip(term_ids, weights)) AS (term_id, weight)",
    )
