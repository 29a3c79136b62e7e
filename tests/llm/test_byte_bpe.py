import base64
import hashlib
import os
import random
import struct
from itertools import batched
from pathlib import Path

import pyarrow.parquet as pq
import pytest
import tiktoken
from tokenizers import Tokenizer

from shelfmark.llm.byte_bpe import OUTPUTS, decode, encode
from shelfmark.llm.jobs import tokenize_documents
from shelfmark.llm.recipe import VOCABULARY_FILE, load_vocabulary
from shelfmark.sources.tables import create_literal_table
from tests.comparison import assert_same_rows
from tests.llm.corpora import make_edge_case_documents, make_documents

PRETOKENIZER_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)


@pytest.fixture(scope="module")
def vocabulary():
    return load_vocabulary()


@pytest.fixture(scope="module")
def plain_encode():
    lines = Path(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE).read_bytes().splitlines()
    ranks = {
        base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)
    }
    return tiktoken.Encoding(
        "plain", pat_str=PRETOKENIZER_PATTERN, mergeable_ranks=ranks, special_tokens={}
    ).encode_ordinary


def make_edge_case_texts() -> list[str]:
    rng = random.Random(5)
    whitespace = "  \n\t\r\x0b\x1c\x85\xa0\u1680\u180e\u2003\u2028\u200b\u3000\ufeff"
    fragments = [*whitespace, *"'a1.é—€日😀\x00", "'s", "'ll", "the"]
    return [
        "<|endoftext|>",
        *("".join(rng.choices(fragments, k=rng.randint(0, 14))) for _ in range(5000)),
    ]


def test_tokenize_job_matches_tiktoken_and_round_trips(spark, medium_dir, plain_encode):
    expected = []
    for doc in pq.read_table(f"{medium_dir}/documents.parquet").to_pylist():
        ids = plain_encode(doc["text"])
        payloads = struct.pack(f"<{len(ids)}I", *ids), doc["text"].encode()
        expected.append(
            (
                doc["doc_id"],
                len(ids),
                *(hashlib.sha256(payload).hexdigest() for payload in payloads),
            )
        )
    assert_same_rows(tokenize_documents(spark, medium_dir), expected)


def test_word_splitting_preserves_token_ids_and_offsets(
    spark, vocabulary, plain_encode
):
    reference_tokenizer = Tokenizer.from_str(vocabulary.json)
    for row in encode(
        make_documents(spark, make_edge_case_texts()), vocabulary
    ).collect():
        assert row.token_ids == plain_encode(row.text)
        assert (
            list(map(tuple, row.offsets))
            == reference_tokenizer.encode(row.text).offsets
        )


def test_encode_matches_tiktoken_across_code_points(spark, vocabulary, plain_encode):
    characters = map(chr, [*range(0xD800), *range(0xE000, 0x34000)])
    texts = [
        "".join(f"{char}'s {char}1 " for char in batch)
        for batch in batched(characters, 500)
    ]
    rows = (
        encode(make_documents(spark, texts), vocabulary, ["token_ids"])
        .toArrow()
        .to_pylist()
    )
    assert [
        hex(ord(row["text"][0]))
        for row in rows
        if row["token_ids"] != plain_encode(row["text"])
    ] == []


def test_decode_preserves_bytes_of_partial_characters(spark, vocabulary, plain_encode):
    ids = plain_encode("a𓀀b")
    tokens_df = create_literal_table(
        spark,
        zip([ids[:2], ids[2:], ids, None, [], [None, -1, 10**6]]),
        "token_ids array<int>",
    )
    head, tail, full, missing, empty, unknown = decode(tokens_df, vocabulary).collect()
    assert head.decoded_bytes + tail.decoded_bytes == "a𓀀b".encode()
    assert (head.decoded_text, full.decoded_text, unknown.decoded_text) == (
        "a\ufffd",
        "a𓀀b",
        "\ufffd\ufffd\ufffd",
    )
    assert missing.decoded_text == empty.decoded_text == ""


def test_edge_case_rows_round_trip(spark, vocabulary):
    encoded_df = encode(make_edge_case_documents(spark), vocabulary, list(OUTPUTS))
    for row in decode(encoded_df.drop("offsets"), vocabulary).toArrow().to_pylist():
        assert row["decoded_text"] == (row["text"] or "") and row["size"] == "size"
        assert row["packed_ids"] == struct.pack(
            f"<{row['n_tokens']}I", *row["token_ids"]
        )


def test_batch_of_null_and_empty_texts_has_no_tokens(spark, vocabulary):
    rows = (
        encode(make_documents(spark, [None, ""]), vocabulary, list(OUTPUTS))
        .select(*OUTPUTS)
        .collect()
    )
    assert [tuple(row) for row in rows] == [(0, [], b"", [], b"")] * 2
