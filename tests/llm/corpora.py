"""Small synthetic corpora for the tests."""

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfmark.sources.tables import create_literal_table

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

# Names that collide with the operators' own columns, plus two that need quoting.
CONFLICTING_COLUMN_NAMES = (
    "row row_key rows copies size Score predicted key digest node value position shard slot kept label rank "
    "length secrets pii_spans token_ids _range a.b x`y"
).split()


def prose(seed: int, words: int = 60) -> str:
    rng = random.Random(seed)
    syllables = "an be co da el fi go hu is ja ko lu me ni or pa ré sü ti ñu".split()
    tokens = (
        "".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(words)
    )
    return " ".join(token + rng.choice([""] * 10 + [",", "."]) for token in tokens)


def make_documents(spark: SparkSession, texts, sources=("web",), ids=None) -> DataFrame:
    texts = list(texts)
    rows = [
        (doc_id, text, "en", sources[i % len(sources)], text and len(text) or 0)
        for i, (doc_id, text) in enumerate(zip(ids or range(len(texts)), texts))
    ]
    return create_literal_table(spark, rows, DOCUMENT_SCHEMA)


def make_edge_case_rows() -> list[tuple]:
    """Return rows covering nulls in every column, blank and very long texts, ties, and duplicate rows and IDs."""
    return [
        *((i, prose(i), "en", f"s{i % 3}", 1) for i in range(12)),
        (20, None, None, None, None),
        (21, "", "en", "s0", 0),
        (22, " \t\n", None, "s1", 3),
        (23, prose(23, 150_000), "de", "s2", 1),
        (24, "x" * 200_000, "fr", None, 1),
        (25, "😀 日本語 \u00a0 é\x00", "ja", "Ü", 9),
        (26, prose(0), "en", "s0", 1),
        *[(27, prose(27), "en", "s1", 1)] * 3,
        (27, prose(28), "en", "s1", 1),
        (None, prose(29), "en", "s2", 1),
        (None, prose(30), "en", "s2", 1),
        (-(2**62), prose(31), "en", "s2", 1),
    ]


def make_edge_case_documents(spark: SparkSession) -> DataFrame:
    extra_columns = (F.lit(name).alias(name) for name in CONFLICTING_COLUMN_NAMES)
    return create_literal_table(spark, make_edge_case_rows(), DOCUMENT_SCHEMA).select(
        "*", *extra_columns
    )


def labels(spark: SparkSession, values) -> DataFrame:
    return create_literal_table(spark, enumerate(values), "doc_id long, label int")


def collect_by_id(df: DataFrame, key: str = "doc_id") -> dict[int, dict]:
    return {row[key]: row for row in df.toArrow().to_pylist()}
