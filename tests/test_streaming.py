"""Tests that incremental streaming runs match the full-table batch results across restarts."""

import os
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest

from shelfmark.plans import streams
from shelfmark.sources.schemas import TABLE_SCHEMAS
from shelfmark.sources.store import Store
from shelfmark.sources.tables import stream_table
from shelfmark.streaming import listings
from tests import shop
from tests.comparison import assert_same_rows, collect_rows
from tests.shop import update

STREAMED_TABLES = {
    "stream_clean_catalog": ["catalog_base", "catalog_detail"],
    "stream_listing_updates": ["listing_updates"],
    "stream_hidden_gems": ["listing_updates"],
    "stream_genre_stats": ["books"],
    "stream_assign_clusters": ["catalog_detail"],
    "stream_recommendations": ["app_requests"],
    "stream_request_counts": ["app_requests"],
}
RESULT_TABLES = {
    "stream_clean_catalog": "books",
    "stream_listing_updates": "listings",
    "stream_hidden_gems": "gem_changes",
    "stream_genre_stats": "genre_stats",
    "stream_assign_clusters": "labelled_listings",
    "stream_recommendations": "answers",
    "stream_request_counts": "request_counts",
}


class StreamingInputFolder:
    """Input directory of edge-case tables; those named in ``streamed_tables`` start empty."""

    def __init__(self, path: Path, streamed_tables: list[str]):
        self.path = path
        self.streamed = streamed_tables
        self.tables = shop.FIXED_TABLES | shop.make_edge_case_tables()
        for table_name in TABLE_SCHEMAS:
            (path / f"{table_name}.parquet").mkdir(parents=True)
            if table_name not in streamed_tables:
                self.add(table_name, self.tables.get(table_name, []))

    def add(self, table_name: str, rows: list[dict]) -> Path:
        table_dir = self.path / f"{table_name}.parquet"
        file_path = table_dir / f"part-{len(os.listdir(table_dir))}.parquet"
        pq.write_table(shop.make_arrow_table(table_name, rows), file_path)
        return file_path

    def add_third(self, offset: int) -> None:
        for table_name in self.streamed:
            self.add(table_name, self.tables[table_name][offset::3])


def inject_commit_failure(monkeypatch, after_commit: bool) -> None:
    original_publish = Store._publish

    def fail_publish_once(store, draft):
        monkeypatch.setattr(Store, "_publish", original_publish)
        if after_commit:
            original_publish(store, draft)
        raise RuntimeError("stopped by the test")

    monkeypatch.setattr(Store, "_publish", fail_publish_once)


def test_micro_batch_rewrites_only_affected_buckets(spark, tmp_path):
    source = StreamingInputFolder(tmp_path / "in", ["listing_updates"])
    store = Store(spark, tmp_path / "out")
    folders_by_batch = []
    for batch in (
        [update(i, 1, book_name=f"Title {i}") for i in range(50)],
        [update(99, 2)],
    ):
        source.add("listing_updates", batch)
        assert (
            streams.stream_listing_updates(spark, source.path, store.root).count() == 50
        )
        folders_by_batch.append(set(store.current().folders("listings")))
    assert len(folders_by_batch[0] & folders_by_batch[1]) == 3 and folders_by_batch[
        0
    ] - folders_by_batch[1] <= set(store.superseded_folders())
    assert not any(
        current.startswith(superseded)
        for superseded in store.superseded_folders()
        for current in folders_by_batch[1]
    )


def test_late_update_retracts_previous_changes(spark, tmp_path):
    source = StreamingInputFolder(tmp_path / "in", ["listing_updates"])
    hidden_gem_fields = {"rating": 5.0, "number_of_reviews": 1}
    steps = [
        (update(1, 5, **hidden_gem_fields), [(1, "entered")]),
        (update(2, 1, **hidden_gem_fields), [(2, "entered")]),
        (
            update(3, 3, withdrawn=True, **hidden_gem_fields),
            [(2, "entered"), (3, "left"), (1, "entered")],
        ),
    ]
    for event, expected_rows in steps:
        source.add("listing_updates", [event])
        changes_df = streams.stream_hidden_gems(spark, source.path, tmp_path / "out")
        assert_same_rows(changes_df.select("update_id", "change"), expected_rows)
    assert len(Store(spark, tmp_path / "out").current().folders("gem_changes")) == 1


def test_only_newer_update_restores_listing_regardless_of_file_mtime(spark, tmp_path):
    source = StreamingInputFolder(tmp_path / "in", ["listing_updates"])

    def run_stream() -> list[tuple]:
        return collect_rows(
            streams.stream_listing_updates(spark, source.path, tmp_path / "out").select(
                "update_id"
            )
        )

    assert run_stream() == []
    for event in (update(1, 5, withdrawn=True), update(2, 4)):
        source.add("listing_updates", [event, update(9, 9, author=None)])
        assert run_stream() == []
    os.utime(source.add("listing_updates", [update(3, 6)]), (86_400, 86_400))
    assert run_stream() == [(3,)]
    assert collect_rows(
        Store(spark, tmp_path / "out").read("ignored_updates").select("update_id")
    ) == [(9,)]


def test_restart_fails_when_stream_checkpoint_is_missing(spark, awkward_dir, tmp_path):
    with Store(spark, tmp_path).commit(batch=7):
        pass
    with pytest.raises(Exception, match="is at batch 7, but its stream restarts at 0"):
        streams.stream_listing_updates(spark, awkward_dir, tmp_path)


def test_running_query_updates_output_table(spark, tmp_path):
    source = StreamingInputFolder(tmp_path / "in", ["books"])
    store = Store(spark, tmp_path / "out")
    source.add("books", shop.make_books("one", "two"))
    query = listings.build_genre_stats_job(
        stream_table(spark, source.path, "books"), store
    ).start("100 milliseconds")
    try:
        query.processAllAvailable()
        assert store.read("genre_stats").first().n_books == 2
    finally:
        query.stop()
