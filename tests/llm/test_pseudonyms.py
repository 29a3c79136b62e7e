"""All PII and keys in this file are synthetic test data."""

import random
import re
from datetime import datetime

import pyarrow.parquet as pq
import pytest

from shelfmark.llm.feistel import FeistelCipher
from shelfmark.llm.jobs import pseudonymise_documents
from shelfmark.llm.pseudonyms import Rewriter, pseudonymise, reidentify
from tests.llm.corpora import (
    make_edge_case_documents,
    make_edge_case_rows,
    collect_by_id,
    make_documents,
    prose,
)

TEST_KEY = b"made up"
FORWARD = Rewriter(FeistelCipher(TEST_KEY))
BACK = Rewriter(FeistelCipher(TEST_KEY), step=-1)

VALID_IDENTIFIERS = {
    "card": [
        "4111111111111111",
        "5500-0000-0000-0004",
        "3782 822463 10005",
        "135410014004955",
    ],
    "iban": [
        "GB82WEST12345698765432",
        "DE89 3704 0044 0532 0130 00",
        "BE68 5390 0754 7034",
    ],
    "ssn": ["078-05-1120"],
    "phone": [
        "+1 (316) 555-2121",
        "316-555-2121",
        "+10165552121",
        "+44 20 7946 0958",
        "+353 1 234 5678",
    ],
    "ipv4": ["192.0.2.17", "10.255.100.9"],
    "date": [
        "2020-02-29",
        "12/31/1999",
        "31/12/1999",
        "01.03.2004",
        "3/4/1990",
        "9 May 1950",
        "March 13, 1987",
    ],
    "email": ["Jo.81@mail7.example.com", "zoë+x@example.org"],
}


def shape(text: str) -> str:
    return re.sub("[A-Z]", "A", re.sub("[a-z]", "a", re.sub("[0-9]", "9", text)))


def passes_luhn_check(number: str) -> bool:
    doubled = "".join(str(2 * int(digit)) for digit in number[-2::-2])
    return sum(map(int, doubled + number[::-2])) % 10 == 0


def pseudonymise_text(text: str) -> str:
    return FORWARD.rewrite(text)[0]


@pytest.mark.parametrize("size", [2, 3, 10, 97, 1000])
def test_shift_is_invertible_permutation_without_fixed_points(size):
    cipher = FeistelCipher(TEST_KEY)
    shifted = [cipher.shift(value, size, "t") for value in range(size)]
    assert sorted(shifted) == list(range(size)) and all(
        new != old for old, new in enumerate(shifted)
    )
    assert [cipher.shift(value, size, "t", -1) for value in shifted] == list(
        range(size)
    )


@pytest.mark.parametrize(
    ("kind", "value"),
    [(kind, value) for kind, values in VALID_IDENTIFIERS.items() for value in values],
)
def test_pseudonym_is_valid_and_preserves_format(kind, value):
    text = f"😀 see {value}, NOW."
    rewritten, spans = FORWARD.rewrite(text)
    assert spans == [(kind, 6, 6 + len(value))]
    assert value not in rewritten and shape(rewritten) == shape(text)
    assert BACK.rewrite(rewritten) == (text, spans)
    assert Rewriter(FeistelCipher(b"another")).rewrite(text)[0] != rewritten


@pytest.mark.parametrize(
    "text",
    [
        "4111111111111112",
        "GB82WEST12345698765433",
        "666-05-1120",
        "116-555-2121",
        "256.1.1.1",
        "1.2.3.4.5",
    ]
    + [
        "10.01.2.3",
        "2021-02-29",
        "1492-10-12",
        "a@b",
        "12 Monkeys 1995",
        "CC BY-NC 4.0.",
        "ab4111111111111111cd",
    ],
)
def test_ignores_invalid_identifiers(text):
    assert FORWARD.rewrite(text) == (text, [])


def test_pseudonyms_are_consistent_across_formats():
    assert pseudonymise_text("4111 1111 1111 1111").replace(
        " ", ""
    ) == pseudonymise_text("4111111111111111")
    assert re.sub(r"\D", "", pseudonymise_text("+1 (316) 555-2121"))[
        1:
    ] == pseudonymise_text("316.555.2121").replace(".", "")
    assert datetime.strptime(
        pseudonymise_text("29.02.2020"), "%d.%m.%Y"
    ) == datetime.fromisoformat(pseudonymise_text("2020-02-29"))
    assert pseudonymise_text("JO@Example.com").lower() == pseudonymise_text(
        "jo@example.com"
    )
    assert (
        pseudonymise_text("jo@example.com").split("@")[1]
        == pseudonymise_text("alex@example.com").split("@")[1]
    )


def test_detects_identifiers_regardless_of_distance_between_them():
    rng = random.Random(7)
    identifiers = [value for values in VALID_IDENTIFIERS.values() for value in values]
    for _ in range(300):
        sampled = rng.choices(identifiers, k=4)
        text = "".join(
            f"{value}; {prose(rng.random(), rng.randint(0, 40))} " for value in sampled
        )
        assert [
            text[start:end] for _, start, end in FORWARD.rewrite(text)[1]
        ] == sampled
    assert (
        pseudonymise_text("BE68 5390 0754 7034 BANK")
        == pseudonymise_text("BE68 5390 0754 7034") + " BANK"
    )


def test_pseudonymise_job_replaces_only_pii(spark, medium_dir):
    results = collect_by_id(pseudonymise_documents(spark, medium_dir))
    num_changed = 0
    pii_pattern = re.compile(
        r"[\w.]+@[\w.]+\w|\+1 \(\d{3}\) \d{3}-\d{4}|\b\d+(?:\.\d+){3}\b|\b\d{16}\b"
    )
    for doc in pq.read_table(f"{medium_dir}/documents.parquet").to_pylist():
        text, candidates = results[doc["doc_id"]]["text"], pii_pattern.findall(
            doc["text"]
        )
        pii_values = [
            value
            for value in candidates
            if not value.isdigit() or passes_luhn_check(value)
        ]
        assert pii_pattern.sub("", text) == pii_pattern.sub("", doc["text"])
        assert [value for value in candidates if value not in text] == pii_values
        assert results[doc["doc_id"]]["n_replaced"] == len(pii_values)
        num_changed += bool(pii_values)
    assert num_changed


def test_reidentify_restores_original_texts(spark):
    texts = [
        None,
        "",
        prose(1, 50_000) + " 4111111111111111",
        "1 " * 50_000,
        "a" * 99_999 + "@" * 9,
        "078-05-1120",
    ]
    pseudonymised_df = pseudonymise(make_documents(spark, texts), TEST_KEY)
    assert [len(row.pii_spans) for row in pseudonymised_df.collect()] == [
        0,
        0,
        1,
        0,
        0,
        1,
    ]
    assert [
        row.text for row in reidentify(pseudonymised_df, TEST_KEY).collect()
    ] == texts


def test_edge_case_rows_pass_through_unchanged(spark):
    rows = pseudonymise(make_edge_case_documents(spark), TEST_KEY).collect()
    assert [row[:5] for row in rows] == make_edge_case_rows() and not any(
        row.pii_spans for row in rows
    )


def test_repeated_value_is_encrypted_only_once(monkeypatch):
    expected = pseudonymise_text("192.0.2.17, ") * 500
    calls = []
    original_shift = FeistelCipher.shift
    monkeypatch.setattr(
        FeistelCipher,
        "shift",
        lambda *args: calls.append(args) or original_shift(*args),
    )
    assert (
        Rewriter(FeistelCipher(TEST_KEY)).rewrite("192.0.2.17, " * 500)[0] == expected
    )
    assert len(calls) == 1
