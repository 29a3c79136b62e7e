import math
from collections import Counter, defaultdict

import pytest

from shelfmark.llm.jobs import mix_documents
from shelfmark.llm.mixing import mix_sources, plan_mix
from tests.comparison import assert_same_rows
from tests.llm.corpora import (
    make_edge_case_documents,
    make_edge_case_rows,
    make_documents,
    prose,
)


def reference_mixture_targets(
    sizes: dict, weights: dict, budget: float, max_epochs: float
) -> dict:
    targets = {}
    while remaining_sources := [source for source in sizes if source not in targets]:
        scale = (budget * sum(sizes.values()) - sum(targets.values())) / sum(
            weights[s] for s in remaining_sources
        )
        capped = {
            s: max_epochs * sizes[s]
            for s in remaining_sources
            if scale * weights[s] > max_epochs * sizes[s]
        }
        targets |= capped or {s: scale * weights[s] for s in remaining_sources}
    return targets


def assert_matches_mixture_config(plan_df) -> None:
    by_source = defaultdict(list)
    for row in plan_df.collect():
        by_source[row.source].append(row)
    sources = sorted(by_source, key=lambda source: (source is None, source))
    sizes = {source: sum(row.size for row in by_source[source]) for source in sources}
    targets = reference_mixture_targets(
        sizes, {source: (3, 1, 2)[n % 3] for n, source in enumerate(sources)}, 1.5, 2
    )
    for source, rows in by_source.items():
        sampling_rate = targets[source] / max(sizes[source], 1)
        assert all(
            row.source_size == sizes[source]
            and row.target == pytest.approx(targets[source])
            for row in rows
        )
        assert all(
            math.floor(sampling_rate) <= row.copies <= math.ceil(sampling_rate)
            for row in rows
        )
        assert abs(sum(row.taken for row in rows) - targets[source]) <= max(
            row.size for row in rows
        )


def test_each_source_is_within_one_document_of_target(either_spark, medium_dir):
    assert_matches_mixture_config(mix_documents(either_spark, medium_dir))


def test_mixed_output_matches_plan_for_edge_case_rows(spark):
    docs_df = make_edge_case_documents(spark)
    plan_df = plan_mix(docs_df, (3, 1, 2), 1.5, 2)
    assert_matches_mixture_config(plan_df)
    rows = plan_df.collect()
    assert sorted(row.size for row in rows) == sorted(
        len((row[1] or "").encode().split()) for row in make_edge_case_rows()
    )

    mixed_df = mix_sources(docs_df, (3, 1, 2), 1.5, 2)
    assert mixed_df.dtypes == docs_df.dtypes
    assert Counter(row.doc_id for row in mixed_df.collect()) == Counter(
        r.doc_id for r in rows for _ in range(r.copies)
    )


def test_plan_depends_on_seed_but_not_partitioning(spark):
    docs_df = make_documents(
        spark,
        (prose(n, 5 + n % 40) for n in range(600)),
        ["hot", "hot", "a", None, "b"],
    )
    weights = {"hot": 1, "a": 2, None: 1}
    plan = plan_mix(docs_df, weights, 0.5).drop("row_key").toArrow()
    assert_same_rows(
        plan_mix(docs_df.repartition(7), weights, 0.5).drop("row_key"), plan
    )
    assert not any(row["copies"] for row in plan.to_pylist() if row["source"] == "b")
    reseeded_plan = plan_mix(docs_df, weights, 0.5, seed=1).drop("row_key").toArrow()
    assert reseeded_plan.sort_by("doc_id")["copies"] != plan.sort_by("doc_id")["copies"]


def test_excess_budget_repeats_every_document_max_epochs_times(spark):
    plan_df = plan_mix(
        make_documents(spark, map(prose, range(10)), ["a", "b"]),
        [1, 5],
        budget=9,
        max_epochs=3,
    )
    assert {row.copies for row in plan_df.collect()} == {3}


def test_rejects_negative_weights(spark):
    with pytest.raises(ValueError, match="negative"):
        plan_mix(make_documents(spark, []), [1, -1])
