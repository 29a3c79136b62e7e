"""Shared classifier utilities: bounded sampling of labelled texts, an optimiser, and prediction columns."""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfmark.functions.columns import quoted
from shelfmark.llm.batches import map_slices
from shelfmark.llm.corpus import valid_text
from shelfmark.sources.staging import checkpoint

THRESHOLD = 0.5

Parameters = dict[str, np.ndarray]


@dataclass(frozen=True)
class TrainingSample:
    """Distinct labelled texts as ``(draw, label, text)``, with the row count of each class.

    ``draw`` is a hash of label and text. Sorting by it gives a deterministic order regardless of partitioning.
    """

    frame: DataFrame
    negatives: int
    positives: int


def draw_sample(
    docs: DataFrame, labels: DataFrame, max_rows: int, max_bytes: int, seed: int
) -> TrainingSample:
    """Sample up to ``max_rows`` / 2 documents per label by hash, capped at ``max_bytes`` of text in total.

    ``labels`` has ``doc_id`` and ``label``. Rows whose label is neither 0 nor 1, or that have no matching document,
    are ignored. Texts are deduplicated so that a heavily duplicated text cannot dominate the model.
    """
    labelled = (
        labels.select("doc_id", F.col("label").cast("int"))
        .filter("doc_id IS NOT NULL")
        .distinct()
    )
    order_by = [F.xxhash64(F.lit(seed), "doc_id"), "doc_id"]
    negatives, positives = (
        labelled.filter(F.col("label") == n).orderBy(*order_by).limit(max_rows // 2)
        for n in (0, 1)
    )
    sampled = docs.select("doc_id", valid_text().alias("text")).join(
        F.broadcast(negatives.union(positives)), "doc_id"
    )
    doc_key = F.xxhash64(F.lit(seed), "label", "text").alias("draw")
    texts = checkpoint(sampled.select(doc_key, "label", "text").distinct())

    sizes = (
        texts.select("draw", "label", F.octet_length("text"))
        .orderBy("draw")
        .limit(max_rows)
        .toArrow()
    )
    doc_keys, label_values, lengths = (column.to_numpy() for column in sizes.columns)
    n_rows = int((np.cumsum(lengths, dtype=np.int64) <= max_bytes).sum())
    within_limit = (
        F.col("draw") <= int(doc_keys[n_rows - 1]) if n_rows else F.lit(False)
    )
    n_positives = int(label_values[:n_rows].sum())
    return TrainingSample(texts.filter(within_limit), n_rows - n_positives, n_positives)


def balanced_sample_weights(labels: np.ndarray) -> np.ndarray:
    """Return sample weights that sum to 0.5 for each class present."""
    return 0.5 / np.bincount(labels, minlength=2)[labels]


def optimise_with_adam(
    initial_params: Parameters,
    grad_fn: Callable[[Parameters], Parameters],
    steps: int,
    lr: float,
) -> Parameters:
    """Run Adam (Kingma and Ba, 2015) with a learning rate that decays linearly to zero."""
    params = {name: value.copy() for name, value in initial_params.items()}
    first_moment = dict.fromkeys(initial_params, 0.0)
    second_moment = dict.fromkeys(initial_params, 0.0)
    for step in range(1, steps + 1):
        step_size = (
            lr * (1 - (step - 1) / steps) * (1 - 0.999**step) ** 0.5 / (1 - 0.9**step)
        )
        for name, grad in grad_fn(params).items():
            first_moment[name] = 0.9 * first_moment[name] + 0.1 * grad
            second_moment[name] = 0.999 * second_moment[name] + 0.001 * grad**2
            params[name] -= (
                step_size * first_moment[name] / (np.sqrt(second_moment[name]) + 1e-10)
            )
    return params


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * logits)


def with_scores(
    docs: DataFrame, score_fn: Callable[[list[str]], np.ndarray], text_col: str
) -> DataFrame:
    """Add ``score`` and ``predicted`` in one pass without a shuffle."""

    def score_batch(texts: pa.Array) -> pa.Array:
        return pa.array(score_fn(texts.to_pylist()), pa.float64())

    score = map_slices(valid_text(quoted(text_col)), lambda: score_batch, "double")
    return docs.withColumns(
        {"score": score, "predicted": (score >= THRESHOLD).cast("int")}
    )
