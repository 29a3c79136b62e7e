"""Build a tokenised training mix from raw documents: filter, deduplicate, mix, encode.

Each stage takes a SparkSession, the previous stage's output and the data directory. Every stage except the last
returns input rows with all columns unchanged. Handling of nulls, empty texts and duplicate rows is defined by the
underlying operator; all stages accept an empty table.
"""

from pyspark.sql import DataFrame, SparkSession

from shelfmark.llm import byte_bpe, exact_dedup, mixing, simhash, toxicity
from shelfmark.llm.corpus import read_table, text_bytes
from shelfmark.llm.recipe import MIX_CONFIG, load_vocabulary, train_toxicity_model
from shelfmark.operators.joins import ensure_parallelism
from shelfmark.sources.staging import new_staging_path


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents, using a classifier trained on the labelled documents in ``sf_dir``."""
    return toxicity.drop_toxic(
        ensure_parallelism(docs, "doc_id"), train_toxicity_model(spark, sf_dir)
    )


def drop_exact_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate by text, ignoring whitespace. Null and blank texts count as duplicates of each other."""
    return exact_dedup.drop_exact_duplicates(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each cluster of SimHash near-duplicates."""
    return simhash.drop_near_duplicates(
        docs, simhash.SHINGLE_WORDS, simhash.MAX_DISTANCE
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample each source to its target, emitting zero, one or two copies of each document."""
    return mixing.mix_sources(docs, **MIX_CONFIG)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each text with its token ids. ``round_trip`` flags whether they decode to the original text."""
    encoded = byte_bpe.encode(
        docs, load_vocabulary(), ["n_tokens", "token_ids", "decoded_bytes"]
    )
    return encoded.withColumn(
        "round_trip", encoded["decoded_bytes"] == text_bytes()
    ).drop("text", "decoded_bytes")


STAGES = [
    ("toxicity", drop_toxic),
    ("exact_dedup", drop_exact_duplicates),
    ("simhash_near_dedup", drop_near_duplicates),
    ("mix_sources", mix_sources),
    ("byte_bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the final output.

    Each stage's output is written to Parquet and read back, so losing an executor recomputes at most part of one stage.
    Outputs go to new subdirectories of ``out_dir``, which defaults to a path in the cluster's shared staging directory.
    """
    out_dir = out_dir or new_staging_path(spark)
    docs = read_table(spark, sf_dir, "documents")
    for stage_number, (name, stage) in enumerate(STAGES, 1):
        stage_dir = f"{out_dir}/{stage_number}_{name}"
        stage(spark, docs, sf_dir).write.parquet(stage_dir)
        docs = spark.read.parquet(stage_dir)
    return docs
