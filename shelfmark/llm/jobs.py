"""Jobs that run each corpus operator with its production settings on a full table in a data directory."""

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfmark.llm import byte_bpe, mixing, quality, secret_scan, simhash, toxicity
from shelfmark.llm.corpus import lower_hex, read_documents, read_table, text_bytes
from shelfmark.llm.embedding_dedup import embedding_duplicates
from shelfmark.llm.exact_dedup import exact_duplicates
from shelfmark.llm.neighbour_graph import SearchConfig
from shelfmark.llm.pseudonyms import pseudonymise
from shelfmark.llm.recipe import (
    MIX_CONFIG,
    QUALITY_FOLD,
    TOXICITY_FOLD,
    load_vocabulary,
    train_toxicity_model,
)
from shelfmark.llm.sharding import hilbert_shards
from shelfmark.sources.staging import checkpoint

PSEUDONYM_SECRET_CONF_KEY = "spark.shelfmark.pseudonymSecret"
_INSECURE_DEMO_KEY = "a public key for trial runs, which protects nothing"


def mix_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how many words each document contributes to the training mix."""
    plan = mixing.plan_mix(read_documents(spark, data_dir), **MIX_CONFIG)
    return plan.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies"
    )


def pseudonymise_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace PII in each document with keyed, format-preserving pseudonyms.

    The key is read from the Spark config ``spark.shelfmark.pseudonymSecret``.
    """
    key = spark.conf.get(PSEUDONYM_SECRET_CONF_KEY, None)
    if not key:
        logging.getLogger(__name__).warning(
            "without %s, anyone can reverse the pseudonyms", PSEUDONYM_SECRET_CONF_KEY
        )
    pseudonymised = pseudonymise(
        read_documents(spark, data_dir), (key or _INSECURE_DEMO_KEY).encode()
    )
    spans = pseudonymised["pii_spans"]
    return pseudonymised.select(
        "doc_id",
        "text",
        _count_spans(spans).alias("n_replaced"),
        _format_spans(spans).alias("spans"),
    )


def shard_documents(
    spark: SparkSession, data_dir: str, n_shards: int = 16
) -> DataFrame:
    """Split the corpus into shards of equal row count along a Hilbert curve over source, language and size."""
    content = text_bytes()
    text_stats = (F.octet_length(content).cast("long") + 1).alias("size"), F.crc32(
        content
    ).alias("text_crc32")
    metadata = checkpoint(
        read_table(spark, data_dir, "documents").select(
            "doc_id", "source", "lang", *text_stats
        )
    )
    sharded = hilbert_shards(
        metadata, ["source", "lang", "size"], n_shards, then_by=["text_crc32", "doc_id"]
    )
    shard_columns = (
        "'rows' AS law",
        "shard",
        "slot",
        "CAST(NULL AS int) AS grown_shard",
        "curve_index",
    )
    return sharded.selectExpr("doc_id", "size", "text_crc32", *shard_columns)


def dedup_embeddings(
    spark: SparkSession, data_dir: str, threshold: float = 0.98
) -> DataFrame:
    """Group near-duplicate embeddings within each label and mark one per group as kept."""
    result = embedding_duplicates(
        read_table(spark, data_dir, "embeddings"),
        SearchConfig(threshold),
        within="label",
    )
    return result.rows.withColumn("audited_recall", F.lit(result.recall).cast("double"))


def dedup_exact(
    spark: SparkSession, data_dir: str, index_dir: str | None = None
) -> DataFrame:
    """Group texts that are identical ignoring whitespace and mark one per group as kept."""
    return exact_duplicates(read_documents(spark, data_dir), index_dir).drop("row_key")


def tokenize_documents(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Round-trip each document through byte-level BPE and return digests of the token ids and decoded bytes."""
    outputs = ["n_tokens", "packed_ids", "decoded_bytes"]
    encoded = byte_bpe.encode(
        read_documents(spark, data_dir), load_vocabulary(tokenizer_dir), outputs
    )
    return encoded.selectExpr(
        "doc_id",
        "n_tokens",
        "sha2(packed_ids, 256) AS ids_sha256",
        "sha2(decoded_bytes, 256) AS decoded_sha256",
    )


def dedup_simhash(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group texts whose SimHash fingerprints are within Hamming distance 3 and mark one per group as kept."""
    return simhash.near_duplicates(read_documents(spark, data_dir)).selectExpr(
        "doc_id",
        f"lpad({lower_hex('fingerprint')}, 16, '0') AS fingerprint",
        "component_id",
        "kept",
    )


def scan_documents_for_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """List suspected credential spans per document, with counts and a digest of those matching a known rule."""
    known_kinds = [rule.kind for rule in secret_scan.RULES]

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*kinds))

    return secret_scan.scan_secrets(read_documents(spark, data_dir)).select(
        "doc_id",
        *(
            _count_spans(filter_by_kind(kind)).alias(f"n_{kind}")
            for kind in known_kinds
        ),
        F.sha2(_format_spans(filter_by_kind(*known_kinds)), 256).alias("base_sha256"),
        _format_spans("secrets").alias("spans"),
    )


def classify_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for toxicity, using a model trained with one fifth of the labels held out."""
    scored = toxicity.score_toxicity(
        read_documents(spark, data_dir), train_toxicity_model(spark, data_dir)
    )
    return scored.select(
        "doc_id", TOXICITY_FOLD.held_out().alias("held_out"), "score", "predicted"
    )


def classify_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for quality, using a model trained with one third of the labels held out."""
    docs = read_documents(spark, data_dir)
    model = quality.fit_quality(
        docs, QUALITY_FOLD.training_labels(read_table(spark, data_dir, "labels"))
    )
    scored = quality.score_quality(docs, model)
    return scored.select(
        "doc_id", QUALITY_FOLD.held_out().alias("held_out"), "score", "predicted"
    )


def _count_spans(spans: Column | str) -> Column:
    return F.size(spans).cast("long")


def _format_spans(spans: Column | str) -> Column:
    entries = F.transform(
        spans, lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"])
    )
    return F.array_join(entries, ",")
