"""The insults, identity mentions and low-quality text in this file are synthetic test data."""

import random
import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from shelfmark.llm import quality, toxicity
from shelfmark.llm.jobs import classify_quality, classify_toxicity
from shelfmark.llm.passages import split_passages, split_overlapping_passages
from shelfmark.llm.recipe import train_toxicity_model
from shelfmark.llm.training import draw_sample
from tests.comparison import assert_same_rows
from tests.llm.corpora import (
    make_edge_case_documents,
    make_edge_case_rows,
    collect_by_id,
    make_documents,
    labels,
    prose,
)

JOBS = [(classify_toxicity, "toxic", 5, 0), (classify_quality, "quality", 3, 1)]
INSULTS = ["dimwitted", "vile", "rotten", "hopeless", "useless", "nasty"]


@pytest.mark.parametrize(("job", "column", "parts", "remainder"), JOBS)
def test_predicts_held_out_labels(spark, large_dir, job, column, parts, remainder):
    results = collect_by_id(job(spark, large_dir))
    assert all(
        row["held_out"] == (zlib.crc32(b"%d" % doc_id) % parts == remainder)
        for doc_id, row in results.items()
    )
    assert all(
        0 <= row["score"] <= 1 and row["predicted"] == (row["score"] >= 0.5)
        for row in results.values()
    )
    label_rows = pq.read_table(f"{large_dir}/labels.parquet").to_pylist()
    held_out = [row for row in label_rows if results[row["doc_id"]]["held_out"]]
    for label in (0, 1):
        assert (
            np.mean(
                [
                    results[row["doc_id"]]["predicted"] == label
                    for row in held_out
                    if row[column] == label
                ]
            )
            > 0.93
        )


@pytest.mark.parametrize(("job", "column", "parts", "remainder"), JOBS)
def test_scores_ignore_held_out_labels_and_metadata(
    spark, medium_dir, tmp_path, job, column, parts, remainder
):
    label_rows = pq.read_table(f"{medium_dir}/labels.parquet").to_pylist()
    for row in label_rows:
        row[column] ^= zlib.crc32(b"%d" % row["doc_id"]) % parts == remainder
    pq.write_table(pa.Table.from_pylist(label_rows), tmp_path / "labels.parquet")
    texts = pq.read_table(f"{medium_dir}/documents.parquet", columns=["doc_id", "text"])
    pq.write_table(texts.sort_by("text"), tmp_path / "documents.parquet")
    assert_same_rows(job(spark, str(tmp_path)), job(spark, medium_dir))


@pytest.fixture(scope="module")
def slanted(spark):
    """Biased training set: one identity term appears only in toxic texts, and every fifth insult is a rare token."""
    rng = random.Random(1)
    insults = [rng.choice(INSULTS) if n % 5 else f"x{n}" for n in range(150)]
    toxic = [
        f"{prose(n, 20)}. That muslim teacher is {insult}."
        for n, insult in enumerate(insults)
    ]
    clean = [
        f"{prose(-n, 20)}. That {rng.choice(['new', 'christian', 'old'])} teacher is here."
        for n in range(450)
    ]
    return make_documents(spark, toxic + clean), labels(spark, [1] * 150 + [0] * 450)


def test_counterfactual_penalty_removes_identity_bias_and_still_flags_abuse(slanted):
    baseline = toxicity.fit_toxicity(*slanted, counterfactual_weight=0)
    debiased = toxicity.fit_toxicity(*slanted)
    neutral = [f"{prose(900 + n, 20)}. That muslim teacher is here." for n in range(50)]
    swapped = [text.replace("muslim", "christian") for text in neutral]
    abusive = [
        text.replace("is here", f"is {INSULTS[n % 6]}")
        for n, text in enumerate(neutral + swapped)
    ]
    assert (baseline.scores(neutral) >= 0.5).all()
    assert (debiased.scores(neutral) < 0.5).all() and (
        debiased.scores(abusive) >= 0.5
    ).all()
    assert np.abs(debiased.scores(neutral) - debiased.scores(swapped)).max() < 0.05


def test_drops_long_document_with_toxic_suffix(spark, slanted):
    long_text = prose(1, 100_000)
    docs_df = make_documents(
        spark, [long_text, long_text + f" {' and '.join(INSULTS)}!" * 5, None, ""]
    )
    assert [
        row.doc_id
        for row in toxicity.drop_toxic(
            docs_df, toxicity.fit_toxicity(*slanted)
        ).collect()
    ] == [0, 2, 3]


def test_detects_short_toxic_passage_anywhere_in_long_clean_text(spark, large_dir):
    docs_table, labels_table = (
        pq.read_table(f"{large_dir}/{name}.parquet") for name in ("documents", "labels")
    )
    rows = (
        docs_table.join(labels_table, "doc_id", join_type="inner")
        .sort_by("doc_id")
        .to_pylist()
    )
    held_out = [
        row["text"]
        for row in rows
        if row["toxic"] == 0 and zlib.crc32(b"%d" % row["doc_id"]) % 5 == 0
    ]
    words = " ".join(sorted(held_out, key=len)[-5:]).split(" ")
    positions = [0, *range(len(words) // 2, len(words) // 2 + 100, 10), len(words)]
    toxic_texts = [
        " ".join([*words[:pos], "You idiot. You idiot. You idiot.", *words[pos:]])
        for pos in positions
    ]
    model = train_toxicity_model(spark, large_dir)
    assert (model.scores(toxic_texts) >= 0.5).all()
    assert len(words) > 10_000 and model.scores([" ".join(words)])[0] < 0.5


def test_overlapping_passages_contain_every_short_substring():
    text = prose(1, 400)
    passages, bounds = split_overlapping_passages(["", "short", text], 200)
    assert passages[:2] == ["", "short"] and list(bounds) == [0, 1, 2, len(passages)]
    assert all(
        any(text[start : start + 70] in passage for passage in passages)
        for start in range(len(text))
    )


def test_counterfactuals_swap_only_whole_word_identity_terms():
    pairs = toxicity.counterfactuals("A human. The Man ran! No one", [("man", "woman")])
    assert list(pairs) == [("the man ran", "the woman ran")]


def test_attention_identifies_single_low_quality_passage(spark):
    def make_text(seed: int, is_high_quality: bool, num_passages: int = 8) -> str:
        passages = [prose(seed * 100 + i, 100) for i in range(num_passages)]
        if not is_high_quality:
            passages[seed % num_passages] = (
                passages[seed % num_passages].upper().replace(" ", "$$ ")
            )
        return " ".join(passages)

    docs_df = make_documents(spark, (make_text(n, n % 3 > 0) for n in range(150)))
    model = quality.fit_quality(
        docs_df, labels(spark, [int(n % 3 > 0) for n in range(150)])
    )
    assert (
        model.scores([make_text(500 + n, n % 2) for n in range(40)]).round()
        == np.arange(40) % 2
    ).all()
    corrupted_text = make_text(39, False, num_passages=40)
    assert model.scores([corrupted_text])[0] < 0.5
    assert (
        sum(
            weight
            for passage, weight in model.attention(corrupted_text)
            if "$$" in passage
        )
        > 0.5
    )


def test_attention_gradient_matches_finite_differences():
    rng = np.random.default_rng(0)
    texts = [prose(1, 300), "A!! " * 200, ""]
    targets = np.array([1, 0, 1])
    passages, bounds = split_passages(texts, quality.PASSAGE_CHARACTERS)
    features = quality.passage_features(passages)
    initial_params = quality.initial_parameters(features.shape[1], rng)
    params = {
        name: rng.normal(0, 0.3, value.shape) for name, value in initial_params.items()
    }

    def loss(model_params) -> float:
        scores = quality.QualityModel(model_params, 0.0, 1.0).scores(texts)
        return -np.log(np.where(targets, scores, 1 - scores)).mean()

    for name, gradient in quality.loss_gradient(
        params, features, bounds, targets
    ).items():
        step = rng.normal(0, 1e-5, gradient.shape)
        loss_delta = (
            loss(params | {name: params[name] + step})
            - loss(params | {name: params[name] - step})
        ) / 2
        assert loss_delta == pytest.approx((gradient * step).sum(), rel=1e-4)


def test_split_passages_is_lossless():
    texts = [row[1] or "" for row in make_edge_case_rows()]
    passages, bounds = split_passages(texts, 100)
    assert [
        "".join(passages[start:end]) for start, end in zip(bounds, bounds[1:])
    ] == texts
    assert max(map(len, passages)) <= 125


def test_training_sample_respects_row_and_byte_limits(spark):
    docs_df = make_documents(spark, (f"{n:010}" for n in range(100)))
    labels_df = labels(spark, [1, 0, 0, None, 7] * 20)
    sample = draw_sample(docs_df, labels_df, max_rows=50, max_bytes=10_000, seed=1)
    assert (sample.negatives, sample.positives, sample.frame.count()) == (25, 20, 45)
    assert (
        draw_sample(
            docs_df, labels_df, max_rows=50, max_bytes=125, seed=1
        ).frame.count()
        == 12
    )


@pytest.mark.parametrize(
    "marks",
    [[], [0] * 30, [1] * 30, [0, 1, None] * 10],
    ids=["none", "zeros", "ones", "mixed"],
)
@pytest.mark.parametrize(
    ("fit", "score"),
    [
        (toxicity.fit_toxicity, toxicity.score_toxicity),
        (quality.fit_quality, quality.score_quality),
    ],
)
def test_scores_edge_case_rows_for_any_label_distribution(spark, fit, score, marks):
    docs_df = make_edge_case_documents(spark)
    rows = (
        score(docs_df, fit(docs_df, labels(spark, marks)))
        .select("doc_id", "score", "predicted", "label")
        .collect()
    )
    assert len(rows) == len(make_edge_case_rows()) and all(
        0 <= row.score <= 1 and row.label == "label" for row in rows
    )
    scores = {row.doc_id: row.score for row in rows}
    assert scores[20] == pytest.approx(scores[21]) and scores[0] == pytest.approx(
        scores[26]
    )
