import itertools
import random
import zlib
from collections import Counter, defaultdict
from datetime import datetime, timedelta

import numpy as np
import pyarrow.parquet as pq
import pytest

from shelfmark.llm.jobs import shard_documents
from shelfmark.llm.sharding import (
    hilbert_index,
    hilbert_shards,
    shard_bounds,
    write_shards,
)
from shelfmark.sources.tables import create_literal_table
from tests.comparison import assert_same_rows
from tests.llm.corpora import make_edge_case_documents, make_edge_case_rows


def assert_shards_follow_curve_order(rows) -> None:
    rows = sorted(rows, key=lambda row: (row.shard, row.slot))
    assert [row.curve_index for row in rows] == sorted(row.curve_index for row in rows)
    for _, shard_rows in itertools.groupby(rows, lambda row: row.shard):
        slots = [row.slot for row in shard_rows]
        assert slots == list(range(len(slots)))


@pytest.mark.parametrize(("dimensions", "bits"), [(1, 5), (2, 4), (3, 3), (4, 2)])
def test_hilbert_curve_visits_each_cell_once_in_unit_steps(dimensions, bits):
    cells = np.array(list(itertools.product(range(1 << bits), repeat=dimensions)))
    index = hilbert_index(cells.T, bits)
    assert sorted(index) == list(range(len(cells)))
    assert (np.abs(np.diff(cells[np.argsort(index)], axis=0)).sum(axis=1) == 1).all()


def test_shard_job_produces_sixteen_balanced_shards(spark, medium_dir):
    rows = shard_documents(spark, medium_dir).collect()
    docs = pq.read_table(f"{medium_dir}/documents.parquet").to_pylist()
    texts = {doc["doc_id"]: doc["text"].encode() for doc in docs}
    expected = [
        (doc_id, len(text) + 1, zlib.crc32(text)) for doc_id, text in texts.items()
    ]
    assert_same_rows([row[:3] for row in rows], expected)
    counts = Counter(row.shard for row in rows)
    assert (
        sorted(counts) == list(range(16))
        and max(counts.values()) - min(counts.values()) <= 1
    )
    assert_shards_follow_curve_order(rows)


def test_filter_on_either_dimension_prunes_most_shards(spark, tmp_path):
    rng = random.Random(1)
    start = datetime(2020, 1, 1)
    rows = [
        (n, rng.lognormvariate(0, 3), start + timedelta(hours=rng.randrange(9000)))
        for n in range(6400)
    ]
    df = create_literal_table(spark, rows, "doc_id long, price double, seen timestamp")
    sharded_df = hilbert_shards(df, ["price", "seen"], 64)
    assert_same_rows(
        hilbert_shards(df.repartition(5), ["price", "seen"], 64), sharded_df
    )

    write_shards(sharded_df, str(tmp_path / "shards"))
    bounds = shard_bounds(
        spark.read.parquet(str(tmp_path / "shards")), ["price", "seen"]
    ).collect()
    assert [shard.n_rows for shard in bounds] == [100] * 64
    for column, filter_value in [
        ("price", 2.0),
        ("seen", start + timedelta(hours=3000)),
    ]:
        assert (
            sum(
                shard[column]["min"] <= filter_value <= shard[column]["max"]
                for shard in bounds
            )
            <= 16
        )


def test_weighted_shards_are_balanced_on_skewed_data(either_spark):
    special_values = [float("nan"), None, float("inf"), -0.0, 0.0]
    rows = [
        (
            n,
            1.0 if n % 3 == 0 else special_values[n % 5] if n < 50 else n / 7,
            n % 90 or None,
        )
        for n in range(3000)
    ]
    df = create_literal_table(either_spark, rows, "doc_id long, x double, bytes long")
    sharded_rows = hilbert_shards(df, ["x"], 10, weight="bytes").collect()
    totals = defaultdict(int)
    for row in sharded_rows:
        totals[row.shard] += row.bytes or 1
    assert len(sharded_rows) == 3000 and all(
        abs(totals[shard] - sum(totals.values()) / 10) <= 89 for shard in range(10)
    )
    assert_shards_follow_curve_order(sharded_rows)


def test_assigns_slot_to_every_edge_case_row(spark):
    sharded_rows = hilbert_shards(
        make_edge_case_documents(spark), ["source", "n_chars", "a.b"], 40
    ).collect()
    assert Counter(row[:5] for row in sharded_rows) == Counter(make_edge_case_rows())
    assert {(row["position"], row["a.b"]) for row in sharded_rows} == {
        ("position", "a.b")
    }
    assert len({row.shard for row in sharded_rows}) == len(sharded_rows)
    assert_shards_follow_curve_order(sharded_rows)
