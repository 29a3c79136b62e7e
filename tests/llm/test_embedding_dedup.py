import numpy as np
import pytest

from shelfmark.llm.embedding_dedup import embedding_duplicates
from shelfmark.llm.neighbour_graph import SearchConfig
from shelfmark.sources.tables import create_literal_table
from tests.comparison import assert_same_rows, collect_rows
from tests.llm.test_components import reference_components

EMBEDDING_SCHEMA = "vec_id long, embedding array<float>, label int"


def table(spark, vectors, labels=None):
    labels = [0] * len(vectors) if labels is None else labels.tolist()
    return create_literal_table(
        spark, zip(range(len(vectors)), vectors.tolist(), labels), EMBEDDING_SCHEMA
    )


def brute_force_dedup(vectors, labels=None) -> list[tuple]:
    normalised = vectors.astype(np.float32).astype(np.float64)
    normalised /= np.linalg.norm(normalised, axis=1, keepdims=True)
    adjacency = (normalised @ normalised.T >= 0.98) & ~np.eye(
        len(normalised), dtype=bool
    )
    if labels is not None:
        adjacency &= labels[:, None] == labels
    component_ids = reference_components(
        range(len(normalised)), np.argwhere(adjacency).tolist()
    )
    return [
        (i, int(adjacency[i].sum()), component_ids[i], component_ids[i] == i)
        for i in range(len(normalised))
    ]


@pytest.fixture(scope="module")
def sheet():
    """Random vectors in a four-dimensional subspace, each with a few near-duplicates."""
    rng = np.random.default_rng(1)
    return rng.normal(size=(2500, 4)) @ np.linalg.qr(rng.normal(size=(32, 4)))[0].T


def recall(result, vectors) -> float:
    counts = dict(row[:2] for row in collect_rows(result.rows))
    expected = dict(row[:2] for row in brute_force_dedup(vectors))
    assert all(counts[vec_id] <= expected[vec_id] for vec_id in expected)
    return sum(counts.values()) / sum(expected.values())


def test_matches_brute_force_with_exact_duplicates_and_skewed_clusters(either_spark):
    rng = np.random.default_rng(0)
    cluster_specs = [
        (700, 0.125),
        (60, 0.0),
        (40, 0.1),
        (150, 0.07),
        *[(3, 0.14)] * 100,
    ]
    clusters = [
        rng.normal(size=48) + noise * rng.normal(size=(size, 48))
        for size, noise in cluster_specs
    ]
    vectors = rng.permutation(
        np.vstack(
            [rng.normal(size=(1000, 48)), *clusters, clusters[0][:30], clusters[2][:9]]
        )
    )
    labels = rng.integers(0, 2, len(vectors))
    df = table(either_spark, vectors, labels)
    result = embedding_duplicates(
        df, SearchConfig(leaf_size=256), within="label", tile_points=100
    )
    assert_same_rows(result.rows, brute_force_dedup(vectors, labels))
    assert result.recall == 1


def test_counts_links_in_large_dense_cluster_without_pairwise_comparison(spark):
    embedding_expr = "transform(sequence(1, 8), i -> float(i + xxhash64(id, i) / pow(2, 70))) AS embedding"
    df = spark.range(30_000).selectExpr("id AS vec_id", embedding_expr)
    result = embedding_duplicates(
        df,
        SearchConfig(neighbours=2, max_neighbours=2, trees=3, leaf_size=64),
        tile_points=8,
    )
    assert_same_rows(
        result.rows.groupBy("n_links", "component_id").count(), [(29_999, 0, 30_000)]
    )


def test_nn_descent_improves_recall_over_trees_alone(spark, sheet):
    def run_dedup(rounds: int):
        config = SearchConfig(neighbours=4, trees=2, leaf_size=16, max_rounds=rounds)
        return embedding_duplicates(table(spark, sheet), config, max_forests=1)

    trees_only = run_dedup(rounds=0)
    refined = run_dedup(rounds=6)
    assert recall(trees_only, sheet) < 0.8 and recall(refined, sheet) > 0.9
    assert trees_only.recall == pytest.approx(recall(trees_only, sheet), abs=0.04)


def test_adds_trees_when_audited_recall_is_below_target(spark, sheet):
    config = SearchConfig(trees=2, leaf_size=16, max_rounds=0)
    result = embedding_duplicates(table(spark, sheet), config, target_recall=0.92)
    assert result.recall >= 0.92 and recall(result, sheet) >= 0.9


def test_finds_isolated_pairs_when_block_is_split_into_many_branches(spark):
    rng = np.random.default_rng(2)
    vectors = np.repeat(rng.normal(size=(1500, 48)), 2, axis=0) + 0.11 * rng.normal(
        size=(3000, 48)
    )
    result = embedding_duplicates(
        table(spark, vectors),
        SearchConfig(leaf_size=16, branch_leaves=8),
        target_recall=0.97,
    )
    assert recall(result, vectors) >= 0.95


def make_isolated_pairs(num_pairs: int, num_singletons: int) -> np.ndarray:
    """Return vector pairs with cosine similarity 0.981, followed by vectors with no near-duplicates."""
    rng = np.random.default_rng(3)
    bases = np.linalg.qr(rng.normal(size=(num_pairs, 48, 2)))[0]
    return np.vstack(
        [
            bases[:, :, 0],
            bases @ [0.981, (1 - 0.981**2) ** 0.5],
            rng.normal(size=(num_singletons, 48)),
        ]
    )


def test_large_block_gets_more_forests_regardless_of_audit_sample_size(spark):
    vectors = make_isolated_pairs(60, 2500)
    result = embedding_duplicates(
        table(spark, vectors),
        SearchConfig(leaf_size=8, branch_leaves=2),
        audit_points=1,
    )
    assert recall(result, vectors) >= 0.98


@pytest.mark.parametrize("group_size", [5, 100], ids=["uncrowded", "crowded"])
def test_dense_clusters_do_not_inflate_recall_estimate(spark, group_size):
    clusters = 1 + 0.01 * np.random.default_rng(4).normal(size=(500, 48))
    vectors = np.vstack([make_isolated_pairs(50, 900), clusters])
    labels = np.r_[[-1] * 1000, np.arange(500) // group_size]
    config = SearchConfig(max_neighbours=8, trees=1, leaf_size=16, max_rounds=0)
    result = embedding_duplicates(
        table(spark, vectors, labels), config, within="label", max_forests=1
    )
    pair_recall = result.rows.filter("vec_id < 100 AND n_links = 1").count() / 100
    assert result.recall <= pair_recall < 0.9


def test_audit_sample_grows_when_few_points_are_linked(spark):
    vectors = make_isolated_pairs(1000, 1000)
    result = embedding_duplicates(
        table(spark, vectors),
        SearchConfig(trees=1, leaf_size=16),
        audit_points=2,
        max_forests=1,
    )
    assert result.recall not in (0, 0.5, 1) and result.recall == pytest.approx(
        recall(result, vectors), abs=0.15
    )


@pytest.mark.parametrize("size", [0, 50])
def test_recall_is_none_when_audit_finds_no_links(spark, size):
    result = embedding_duplicates(table(spark, make_isolated_pairs(0, size)))
    assert result.recall is None and result.rows.filter("kept").count() == size


def test_handles_edge_case_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("inf"), 0.0],
        [float("-inf"), 1.0],
    ] * 2
    rows = [(vec_id, vector, 1) for vec_id, vector in enumerate(invalid_vectors)]
    rows += [
        (20, [1.0, 0.0], None),
        (21, [1.0, 0.0], None),
        (22, [1.0, 0.0], 2),
        (23, [1.0, 0.0, 0.0], 1),
    ]
    rows += [
        (None, [1.0, 0.0], 1),
        *[(30, [1.0, 0.0], 1)] * 2,
        (31, [3e38, -0.0], 1),
        (32, [1e-40, 0], 1),
    ]
    df = create_literal_table(spark, rows, EMBEDDING_SCHEMA).selectExpr(
        "*", "1 AS id", "2 AS block", "3 AS vector", "4 AS kept"
    )
    expected = [
        (
            (row[0], 3, 30, row[0] == 30)
            if (row[0] or 0) >= 30
            else (row[0], 0, row[0], True)
        )
        for row in rows
    ]
    assert_same_rows(embedding_duplicates(df, within="label").rows, expected)
