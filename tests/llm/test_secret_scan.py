"""All credentials in this file are synthetic test data."""

import hashlib
import math
import random
import re
import string
from collections import Counter

import pyarrow.parquet as pq
import pytest

from shelfmark.llm.jobs import scan_documents_for_secrets
from tests.llm.corpora import collect_by_id, make_documents

REFERENCE_PATTERNS = [
    (
        "assign",
        r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    ("access", "AKIA[A-Z0-9]+", 0, 20),
    ("hex", "[0-9a-f]+", 0, 24),
]


def reference_spans(text: str) -> list[tuple]:
    spans = [
        (kind, *match.span())
        for kind, pattern, group, min_length in REFERENCE_PATTERNS
        for match in re.finditer(pattern, text)
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def test_scan_job_detects_known_patterns_and_ignores_plain_text(spark, medium_dir):
    results = collect_by_id(scan_documents_for_secrets(spark, medium_dir))
    for doc in pq.read_table(f"{medium_dir}/documents.parquet").to_pylist():
        row, spans = results[doc["doc_id"]], reference_spans(doc["text"])
        expected = ["{}:{}:{}".format(*span) for span in spans]
        assert (
            row["base_sha256"]
            == hashlib.sha256(",".join(expected).encode()).hexdigest()
        )
        assert Counter(
            {kind: row[f"n_{kind}"] for kind, *_ in REFERENCE_PATTERNS}
        ) == Counter(span[0] for span in spans)
        assert [
            span
            for span in row["spans"].split(",")
            if span and not span.startswith("entropy")
        ] == expected
        assert bool(row["spans"]) == bool(spans)
