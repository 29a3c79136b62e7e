import random
from itertools import groupby

import numpy as np
import pyarrow as pa
import pytest

from shelfmark.operators import neighbours
from shelfmark.operators.kernels.best_lists import TopNLists, TermIndex
from shelfmark.operators.kernels.rows import SparseRows
from shelfmark.plans.inputs import Inputs
from shelfmark.settings import BLOCK_BYTES, BROADCAST_TABLE_BYTES
from tests import shop
from tests.comparison import assert_same_rows, collect_rows
from tests.traffic import measure_shuffle_bytes


@pytest.fixture
def common_words_dir(tmp_path) -> str:
    """Write 3,000 books with no rare terms: each uses 40 of 200 words and shares 38 with a paired book."""
    rng, texts = random.Random(8), []
    for _ in range(1500):
        words = [f"w{word_id}" for word_id in rng.sample(range(200), 42)]
        texts += [" ".join(words[:40]), " ".join(words[2:])]
    return shop.write(tmp_path, books=shop.make_books(*rng.sample(texts, len(texts))))


def load_vectors_with_small_blocks(spark, data_dir: str):
    session = spark.newSession()
    session.conf.set(BLOCK_BYTES.key, "150000")
    session.conf.set("spark.sql.shuffle.partitions", "17")
    return Inputs(session, data_dir).vectors


def test_nearest_books_does_not_replicate_blocks_per_tile(spark, common_words_dir):
    vectors = load_vectors_with_small_blocks(spark, common_words_dir)
    actual_rows = []
    shuffle_bytes = measure_shuffle_bytes(
        spark,
        lambda: actual_rows.extend(
            collect_rows(neighbours.nearest_books(vectors.table, vectors))
        ),
    )
    baseline_vectors = Inputs(spark, common_words_dir).vectors
    assert_same_rows(
        neighbours.nearest_books(baseline_vectors.table, baseline_vectors), actual_rows
    )
    assert shuffle_bytes < 8 * vectors.table.bytes


def test_similar_books_matches_baseline_with_bounded_shuffle(spark, common_words_dir):
    vectors = load_vectors_with_small_blocks(spark, common_words_dir)
    actual_rows = []
    shuffle_bytes = measure_shuffle_bytes(
        spark,
        lambda: actual_rows.extend(collect_rows(neighbours.similar_books(vectors))),
    )
    assert_same_rows(
        neighbours.similar_books(Inputs(spark, common_words_dir).vectors), actual_rows
    )
    assert shuffle_bytes < 12 * vectors.table.bytes


def test_approx_similar_books_does_not_shuffle_vectors_per_pair_or_champion_lists_per_term(
    spark, common_words_dir
):
    vectors = load_vectors_with_small_blocks(spark, common_words_dir)
    actual_rows = []
    vectors.frame.sparkSession.conf.set(BROADCAST_TABLE_BYTES.key, "10000")
    shuffle_bytes = measure_shuffle_bytes(
        spark,
        lambda: actual_rows.extend(
            collect_rows(neighbours.approx_similar_books(vectors))
        ),
    )
    assert_same_rows(
        neighbours.approx_similar_books(Inputs(spark, common_words_dir).vectors),
        actual_rows,
    )
    assert shuffle_bytes < 25 * vectors.table.bytes


def test_score_pairs_does_not_shuffle_vectors_per_pair(spark, common_words_dir):
    vectors = load_vectors_with_small_blocks(spark, common_words_dir)
    candidate_ids_expr = "explode(transform(sequence(1, 22), step -> (row_id + 131 * step) % 3000)) AS row_id"
    pairs_df = vectors.frame.selectExpr("row_id AS seed_row_id", candidate_ids_expr)
    shuffle_bytes = measure_shuffle_bytes(
        spark, lambda: collect_rows(neighbours._score_pairs(pairs_df, vectors.table))
    )
    assert shuffle_bytes < 3 * vectors.table.bytes


def test_similar_books_shuffles_vectors_only_once(spark, common_words_dir):
    vectors = load_vectors_with_small_blocks(spark, common_words_dir)
    assert (
        measure_shuffle_bytes(
            spark, lambda: collect_rows(neighbours.similar_books(vectors))
        )
        < 2 * vectors.table.bytes
    )


@pytest.mark.parametrize("longest", [60, 5000])
def test_top_n_across_blocks_matches_brute_force(longest):
    rng = np.random.default_rng(3)
    ranks = np.arange(1, 5001)
    matrix = (
        (rng.random((900, 5000)) < 4 / (ranks + 6))
        * np.log(ranks + 1)
        * rng.integers(1, 3, (900, 5000))
    )
    matrix[:10, :longest], matrix[10:40, 8:], matrix[40:70, :2000], matrix[70:90] = (
        1,
        0,
        0,
        matrix[90],
    )
    matrix /= np.maximum(np.linalg.norm(matrix, axis=1, keepdims=True), 1e-9)
    term_ids = list(map(np.flatnonzero, matrix))
    table = pa.table(
        {
            "row_id": range(900),
            "term_ids": term_ids,
            "weights": list(map(np.take, matrix, term_ids)),
        }
    )

    top_n = TopNLists(SparseRows(table), 6)
    for block in np.split(rng.permutation(900), [3, 310, 311, 650]):
        top_n.offer(TermIndex(SparseRows(table.take(block))))
    for actual, scores in zip(
        top_n.result().to_pylist(), matrix @ matrix.T, strict=True
    ):
        expected_ids = [
            row_id
            for row_id in np.argsort(-scores.round(9), kind="stable")[:6]
            if scores[row_id] > 0
        ]
        assert actual["row_ids"] == expected_ids and actual["scores"] == pytest.approx(
            scores[expected_ids]
        )
