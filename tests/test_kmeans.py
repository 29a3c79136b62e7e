import pickle

import numpy as np
import pyarrow as pa
import pytest

from shelfmark.operators import clusters
from shelfmark.plans import preparation
from shelfmark.settings import BROADCAST_MODEL_BYTES
from tests import shop
from tests.comparison import assert_same_rows, collect_rows


def fit_cluster_labels(spark, data_dir: str, **options) -> list[tuple]:
    return sorted(
        collect_rows(
            preparation.cluster_catalog(spark, data_dir, **options).select(
                "row_id", "cluster"
            )
        )
    )


def test_fit_is_independent_of_plan_and_row_order(
    spark, spark_at_scale, awkward_dir, tmp_path
):
    reversed_dir = shop.write(
        tmp_path, books=shop.make_edge_case_tables()["books"][::-1]
    )
    assert fit_cluster_labels(spark, awkward_dir) == fit_cluster_labels(
        spark_at_scale, reversed_dir
    )


def test_disjoint_vocabularies_form_separate_clusters(spark, tmp_path):
    data_dir = shop.write(
        tmp_path,
        books=shop.make_books(*[" ".join(terms[:3]) for terms in shop.TOPIC_TERMS] * 4),
    )
    assert fit_cluster_labels(spark, data_dir) == [
        (row_id, row_id % 5) for row_id in range(20)
    ]


def test_no_empty_clusters_when_nearly_all_vectors_are_identical(spark, tmp_path):
    data_dir = shop.write(
        tmp_path, books=shop.make_books(*["red fox"] * 3000, "blue owl", "the")
    )
    assert [cluster for _, cluster in fit_cluster_labels(spark, data_dir, k=3)] == [
        0
    ] * 3000 + [1, 2]


@pytest.mark.parametrize(
    ("assigned", "expected"),
    [
        ([0, 0, 1], [(0, 2, 1.0, 2 / 3), (1, 1, 0.0, 2 / 3)]),
        ([0, 1, 1], [(0, 1, 0.0, -1 / 3), (1, 2, -0.5, -1 / 3)]),
        ([3, 3, 3], [(3, 3, None, None)]),
    ],
)
def test_silhouette_handles_duplicates_singletons_and_single_cluster(
    spark, assigned, expected
):
    weights_df = spark.sql(
        "SELECT * FROM VALUES (0L, 'a', 1D), (1L, 'a', 1D), (2L, 'b', 1D) AS w(row_id, term, weight)"
    )
    labels_df = spark.createDataFrame(
        list(enumerate(assigned)), "row_id bigint, cluster int"
    )
    assert_same_rows(clusters.silhouette(weights_df, labels_df), expected)


def measure_largest_broadcast(spark, monkeypatch, action) -> int:
    sizes = []
    original_broadcast = spark.sparkContext.broadcast

    def record_broadcast_size(value):
        sizes.append(len(pickle.dumps(value)))
        return original_broadcast(value)

    monkeypatch.setattr(spark.sparkContext, "broadcast", record_broadcast_size)
    action()
    return max(sizes)


def make_rare_word_texts() -> list[str]:
    """Return 50 texts containing 5,000 words in total, each occurring exactly once."""
    return [
        " ".join(f"w{text_index}x{word_index}" for word_index in range(100))
        for text_index in range(50)
    ]


def test_cluster_catalog_does_not_broadcast_rare_terms_per_cluster(
    spark, tmp_path, monkeypatch
):
    data_dir = shop.write(tmp_path, books=shop.make_books(*make_rare_word_texts()))
    assert (
        measure_largest_broadcast(
            spark, monkeypatch, lambda: fit_cluster_labels(spark, data_dir)
        )
        < 16 * 5000
    )


def test_prepare_catalog_does_not_broadcast_rare_terms_per_cluster(
    spark, tmp_path, monkeypatch
):
    base_rows = [
        {"row_id": row_id, "book_name": f"Title {row_id}", "author": "A"}
        for row_id in range(50)
    ]
    detail_rows = [
        row | {"description": text}
        for row, text in zip(base_rows, make_rare_word_texts())
    ]
    data_dir = shop.write(tmp_path, catalog_base=base_rows, catalog_detail=detail_rows)
    assert (
        measure_largest_broadcast(
            spark, monkeypatch, lambda: preparation.prepare_catalog(spark, data_dir)
        )
        < 16 * 5000
    )
