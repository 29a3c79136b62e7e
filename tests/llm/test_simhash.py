import itertools
import random

import numpy as np
import pyarrow.parquet as pq
import pytest
import xxhash

from shelfmark.llm.jobs import dedup_simhash
from shelfmark.llm.simhash import (
    Ring,
    drop_near_duplicates,
    fingerprint,
    hamming_edges,
    near_duplicates,
)
from shelfmark.sources.tables import create_literal_table
from tests.comparison import assert_same_rows
from tests.llm.corpora import (
    make_edge_case_documents,
    make_edge_case_rows,
    make_documents,
    prose,
)
from tests.llm.test_components import reference_components


def plain_simhash(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    shingles = (
        [words[i : i + 3] for i in range(max(len(words) - 2, 1))] if words else []
    )
    hashes = [
        xxhash.xxh64(b" ".join(shingle), seed=42).intdigest() for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def brute_force_hamming_pairs(fingerprints: np.ndarray, max_distance: int) -> list:
    return np.argwhere(
        np.triu(
            np.bitwise_count(fingerprints[:, None] ^ fingerprints) <= max_distance, 1
        )
    ).tolist()


def test_fingerprint_matches_reference_simhash(spark):
    texts = [
        None,
        "",
        " \n",
        "One",
        "one TWO",
        "a b c d",
        "É é\u00a0x\x0by z",
        "a b c " * 40_000,
        prose(1),
    ]
    actual = make_documents(spark, texts).select(fingerprint("text")).collect()
    assert [value % 2**64 for (value,) in actual] == list(map(plain_simhash, texts))


def test_dedup_simhash_matches_brute_force(either_spark, small_dir):
    docs = pq.read_table(f"{small_dir}/documents.parquet").to_pydict()
    ids = docs["doc_id"]
    fingerprints = np.array(list(map(plain_simhash, docs["text"])), np.uint64)
    component_ids = reference_components(
        ids, [(ids[a], ids[b]) for a, b in brute_force_hamming_pairs(fingerprints, 3)]
    )
    expected = [
        (
            doc_id,
            f"{simhash:016x}",
            component_ids[doc_id],
            component_ids[doc_id] == doc_id,
        )
        for doc_id, simhash in zip(ids, fingerprints)
    ]
    assert_same_rows(dedup_simhash(either_spark, small_dir), expected)


def test_ring_filter_accepts_all_three_bit_differences_and_rejects_distant_pairs():
    three_bit_diffs = np.array(
        [
            sum(1 << bit for bit in bits)
            for bits in itertools.combinations(range(64), 3)
        ],
        np.uint64,
    )
    assert len(
        set().union(
            *(Ring(3).viable(three_bit_diffs, start).tolist() for start in range(4))
        )
    ) == len(three_bit_diffs)
    shared_segment_diffs = (
        np.random.default_rng(0).integers(0, 2**48, 100_000, np.uint64) << 16
    )
    assert not len(Ring(3).viable(shared_segment_diffs, 0))


@pytest.mark.parametrize(
    ("distance", "block_rows"), [(1, 5000), (2, 100), (3, 100), (3, 5000), (5, 300)]
)
def test_hamming_edges_preserve_connected_components_in_dense_clusters(
    spark, distance, block_rows
):
    rng, fingerprints = random.Random(distance), set()
    for bit_positions, size in [
        (range(64), 900),
        (range(34, 64), 1500),
        *[(range(64), 4)] * 100,
    ]:
        centre = rng.getrandbits(64)
        fingerprints |= {
            centre
            ^ sum(1 << bit for bit in rng.sample(bit_positions, rng.randint(0, 9)))
            for _ in range(size)
        }
    fingerprints = np.array(list(fingerprints), np.uint64)
    nodes = fingerprints.view(np.int64).tolist()
    edges = hamming_edges(
        create_literal_table(spark, zip(nodes), "node long"), distance, block_rows
    ).collect()
    expected = [
        (nodes[a], nodes[b])
        for a, b in brute_force_hamming_pairs(fingerprints, distance)
    ]
    assert reference_components(nodes, edges) == reference_components(nodes, expected)


def test_drop_near_duplicates_keeps_one_document_per_group(spark):
    original = prose(1, 5000)
    texts = [
        prose(2, 500),
        original + " more",
        original,
        "Intro " + original,
        prose(3, 500),
    ]
    assert sorted(
        row.doc_id
        for row in drop_near_duplicates(make_documents(spark, texts)).collect()
    ) == [0, 1, 4]


def test_deduplicates_edge_case_documents(spark):
    docs = make_edge_case_documents(spark)
    actual = near_duplicates(docs).collect()
    assert len(actual) == len(make_edge_case_rows())
    assert {row.doc_id: row.component_id for row in actual if not row.kept} == {
        21: 20,
        22: 20,
        26: 0,
    }
    deduplicated = drop_near_duplicates(docs)
    assert (
        deduplicated.dtypes == docs.dtypes
        and deduplicated.count() == len(set(make_edge_case_rows())) - 3
    )
