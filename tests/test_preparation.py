"""Tests for chaining, resuming and publishing persisted preparation stages."""

import pytest
from shelfmark.plans import preparation
from shelfmark.plans.inputs import Inputs
from shelfmark.sources.store import Draft, Store
from tests import shop
from tests.comparison import assert_same_rows


@pytest.fixture(scope="module")
def prepared(spark, small_dir, tmp_path_factory):
    store = Store(spark, tmp_path_factory.mktemp("prepared"))
    return store, preparation.prepare_catalog(spark, small_dir, store.root).toArrow()


def test_interrupted_run_resumes_from_incomplete_stage(
    prepared, spark, small_dir, tmp_path, monkeypatch
):
    written_tables = []
    original_overwrite = Draft.overwrite

    def interrupt_first_write_per_table(draft, name, df):
        result = original_overwrite(
            draft, name, df if name in written_tables else df.limit(1)
        )
        written_tables.append(name)
        if written_tables.count(name) == 1:
            raise KeyboardInterrupt
        return result

    monkeypatch.setattr(Draft, "overwrite", interrupt_first_write_per_table)
    for _ in range(3):
        with pytest.raises(KeyboardInterrupt):
            preparation.prepare_catalog(spark, small_dir, tmp_path)
    for _ in range(2):
        assert_same_rows(
            preparation.prepare_catalog(spark, small_dir, tmp_path), prepared[1]
        )
    assert written_tables == [
        "cleaned",
        "cleaned",
        "engineered",
        "engineered",
        "books",
        "books",
    ]


def test_changed_feeds_are_reprocessed(spark, tmp_path):
    for rating in (4.0, 5.0):
        rows = [shop.make_listing(0, rating)]
        data_dir = shop.write(
            tmp_path / f"in{rating}", catalog_base=rows, catalog_detail=rows
        )
        result_df = preparation.prepare_catalog(spark, data_dir, tmp_path / "out")
        assert_same_rows(
            result_df.select("rating", "genre", "cluster"), [(rating, "", 0)]
        )


def test_chained_stages_match_full_pipeline(prepared, spark, small_dir, tmp_path):
    preparation.clean_catalog(spark, small_dir, tmp_path / "1")
    preparation.engineer_features(spark, tmp_path / "1", tmp_path / "2")
    preparation.cluster_catalog(spark, [tmp_path / "2", small_dir], tmp_path / "3")
    assert_same_rows(
        Store(spark, tmp_path / "3").read("books"), prepared[0].read("books")
    )


def test_publish_replaces_previous_version_unless_rows_are_missing(
    spark, tmp_path, monkeypatch
):
    store = Store(spark, tmp_path / "out")
    for num_books in (3, 2):
        data_dir = shop.write(
            tmp_path / f"in{num_books}", books=shop.make_books(*["clue1"] * num_books)
        )
        summary_df = preparation.publish_clustered_catalog(spark, data_dir, store.root)
        assert_same_rows(
            summary_df.select("n_books", "n_weights"), [(num_books, num_books)]
        )

    monkeypatch.setattr(
        Inputs,
        "labels",
        lambda inputs, _: inputs.books.limit(1).selectExpr("row_id", "0 AS cluster"),
    )
    with pytest.raises(RuntimeError, match="1 of 3 books"):
        preparation.publish_clustered_catalog(spark, tmp_path / "in3", store.root)
    assert store.read("books").count() == 2
