"""A quality classifier that learns passage-level attention from document-level labels.

A document is a bag of passages, and only the bag is labelled. Every passage is encoded as a vector h. A gated
attention layer weights the passages by softmax(w . (tanh(V h) * sigmoid(U h))), and a logistic layer scores their
weighted mean (Ilse, Tomczak and Welling, "Attention-based deep multiple instance learning", 2018). All three
layers are trained jointly, so a single informative passage can determine a long document's score.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from shelfmark.llm.batches import sizes_to_offsets, run_bounds
from shelfmark.llm.passages import (
    CharClass,
    TokenizedPassages,
    split_passages,
    iter_chunks,
)
from shelfmark.llm.training import (
    Parameters,
    balanced_sample_weights,
    optimise_with_adam,
    draw_sample,
    sigmoid,
    with_scores,
)
from shelfmark.settings import MIB

MAX_TRAINING_ROWS = 6000
MAX_TRAINING_BYTES = 24 * MIB
PASSAGE_CHARACTERS = 600

_WORD_BUCKETS = 128
_MAX_WORD_LENGTH = 15
_HIDDEN, _ATTENTION = 32, 16
_STEPS = 500
_STEP_SIZE = 0.005
_BAGS_PER_STEP = 64
_WEIGHT_DECAY = 0.002


@dataclass(frozen=True)
class QualityModel:
    """Model parameters (about 10,000, regardless of corpus size) and feature standardisation statistics."""

    parameters: Parameters
    centre: np.ndarray
    scale: np.ndarray

    def scores(self, texts: Sequence[str]) -> np.ndarray:
        return self._pooled(texts).scores

    def attention(self, text: str) -> list[tuple[str, float]]:
        """Return each passage with its attention weight, which shows its influence on the text's score."""
        passages, _ = split_passages([text], PASSAGE_CHARACTERS)
        return list(zip(passages, self._pooled([text]).weights.tolist()))

    def _pooled(self, texts: Sequence[str]) -> "_Pooling":
        passages, bag_offsets = split_passages(texts, PASSAGE_CHARACTERS)
        feature_chunks = map(
            passage_features, iter_chunks(passages, PASSAGE_CHARACTERS)
        )
        hidden = [
            _encode(self.parameters, (features - self.centre) / self.scale)
            for features in feature_chunks
        ]
        return _Pooling(self.parameters, np.concatenate(hidden), bag_offsets)


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = MAX_TRAINING_ROWS,
    max_bytes: int = MAX_TRAINING_BYTES,
    seed: int = 42,
) -> QualityModel:
    """Train a quality model on ``docs`` using ``labels`` (``doc_id``, ``label``), where 1 is good and 0 is bad.

    Training uses all passages from a sample of at most ``max_rows`` documents and ``max_bytes`` of text.
    Null labels are ignored. With no training examples, every text scores 0.5.
    """
    sample = draw_sample(docs, labels, max_rows, max_bytes, seed)
    table = sample.frame.mapInArrow(
        _build_examples, "draw long, part int, label int, features array<float>"
    ).toArrow()
    table = table.sort_by([("draw", "ascending"), ("part", "ascending")])

    num_features = passage_features([""]).shape[1]
    rng = np.random.default_rng(seed)
    initial_params = initial_parameters(num_features, rng)
    if not len(table):
        return QualityModel(
            initial_params, np.zeros(num_features), np.ones(num_features)
        )

    features = (
        table["features"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, num_features)
    )
    mean = features.mean(axis=0, dtype=np.float64)
    scale = features.std(axis=0, dtype=np.float64) + 0.05
    bag_offsets = run_bounds(table["draw"].to_numpy())
    targets = table["label"].to_numpy()[bag_offsets[:-1]]
    sampling_probs = (
        balanced_sample_weights(targets) / balanced_sample_weights(targets).sum()
    )

    def compute_minibatch_gradient(params: Parameters) -> Parameters:
        bags = rng.choice(len(targets), _BAGS_PER_STEP, p=sampling_probs)
        row_indices = np.concatenate(
            [np.arange(bag_offsets[bag], bag_offsets[bag + 1]) for bag in bags]
        )
        grads = loss_gradient(
            params,
            (features[row_indices] - mean) / scale,
            sizes_to_offsets(np.diff(bag_offsets)[bags]),
            targets[bags],
        )
        return {
            name: grad + _WEIGHT_DECAY * params[name] for name, grad in grads.items()
        }

    return QualityModel(
        optimise_with_adam(
            initial_params, compute_minibatch_gradient, _STEPS, _STEP_SIZE
        ),
        mean,
        scale,
    )


def score_quality(
    docs: DataFrame, model: QualityModel, text: str = "text"
) -> DataFrame:
    """Add ``score`` (0 to 1) and ``predicted`` (1 if ``score`` >= 0.5), based only on the text and using all passages.

    A null or empty text is scored as one empty passage. Identical texts get identical scores, up to rounding.
    """
    return with_scores(docs, model.scores, text)


def passage_features(passages: Sequence[str]) -> np.ndarray:
    """Return one feature row per passage, holding the square roots of relative frequencies.

    The features cover character-class bigrams, word lengths and word hash buckets, followed by the fractions of
    duplicate words and duplicate word bigrams.
    """
    tokens = TokenizedPassages(passages)
    hashes = tokens.hashes()

    def build_histograms(
        passage_ids: np.ndarray, bins: np.ndarray, num_bins: int
    ) -> np.ndarray:
        return np.bincount(
            passage_ids * num_bins + bins, minlength=tokens.count * num_bins
        ).reshape(-1, num_bins)

    def count_duplicates(passage_ids: np.ndarray, values: np.ndarray) -> np.ndarray:
        keys = np.sort(passage_ids << 40 | (values >> 24).view(np.int64))
        return np.bincount(
            keys[1:][keys[1:] == keys[:-1]] >> 40, minlength=tokens.count
        )[:, None]

    class_bigrams = np.roll(tokens.kinds, 1) * np.uint8(len(CharClass)) + tokens.kinds
    char_counts = build_histograms(
        np.repeat(np.arange(tokens.count), tokens.sizes),
        class_bigrams,
        len(CharClass) ** 2,
    )
    word_counts = np.hstack(
        [
            build_histograms(
                tokens.passage,
                np.minimum(tokens.lengths, _MAX_WORD_LENGTH) - 1,
                _MAX_WORD_LENGTH,
            ),
            build_histograms(
                tokens.passage, (hashes % _WORD_BUCKETS).view(np.int64), _WORD_BUCKETS
            ),
            count_duplicates(tokens.passage, hashes),
            count_duplicates(*tokens.pairs(hashes)),
        ]
    )
    return np.sqrt(
        np.hstack(
            [
                char_counts / tokens.sizes[:, None],
                word_counts / tokens.per_passage.clip(1)[:, None],
            ]
        )
    )


def initial_parameters(num_features: int, rng: np.random.Generator) -> Parameters:
    def init_weights(fan_in: int, *output_dims: int) -> np.ndarray:
        return rng.normal(0, fan_in**-0.5, (fan_in, *output_dims))

    return {
        "encoder": init_weights(num_features, _HIDDEN),
        "encoder_bias": np.zeros(_HIDDEN),
        "content": init_weights(_HIDDEN, _ATTENTION),
        "gate": init_weights(_HIDDEN, _ATTENTION),
        "attention": init_weights(_ATTENTION),
        "output": np.zeros(_HIDDEN),
        "output_bias": np.zeros(1),
    }


def loss_gradient(
    params: Parameters,
    features: np.ndarray,
    bag_offsets: np.ndarray,
    targets: np.ndarray,
) -> Parameters:
    """Compute the gradient of the mean cross-entropy over a batch of bags. ``features`` has one row per passage."""
    hidden = _encode(params, features)
    pooling = _Pooling(params, hidden, bag_offsets)
    content, gate = pooling.content, pooling.gate

    grad_logits = (pooling.scores - targets) / len(targets)
    weighted_grad = grad_logits[pooling.bag] * pooling.weights
    grad_attention = weighted_grad * (
        (hidden - pooling.means[pooling.bag]) @ params["output"]
    )
    grad_product = np.outer(grad_attention, params["attention"])
    grad_content = grad_product * gate * (1 - content**2)
    grad_gate = grad_product * content * gate * (1 - gate)
    grad_hidden = (
        np.outer(weighted_grad, params["output"])
        + grad_content @ params["content"].T
        + grad_gate @ params["gate"].T
    )
    grad_preactivation = grad_hidden * (1 - hidden**2)
    return {
        "encoder": features.T @ grad_preactivation,
        "encoder_bias": grad_preactivation.sum(axis=0),
        "content": hidden.T @ grad_content,
        "gate": hidden.T @ grad_gate,
        "attention": (content * gate).T @ grad_attention,
        "output": pooling.means.T @ grad_logits,
        "output_bias": grad_logits.sum(keepdims=True),
    }


def _encode(params: Parameters, features: np.ndarray) -> np.ndarray:
    return np.tanh(features @ params["encoder"] + params["encoder_bias"])


class _Pooling:
    """Gated attention pooling over bags of encoded passages. Retains the activations needed for backpropagation."""

    def __init__(self, params: Parameters, hidden: np.ndarray, bag_offsets: np.ndarray):
        bag_starts = bag_offsets[:-1]
        self.bag = np.repeat(np.arange(len(bag_starts)), np.diff(bag_offsets))
        self.content = np.tanh(hidden @ params["content"])
        self.gate = sigmoid(hidden @ params["gate"])
        logits = (self.content * self.gate) @ params["attention"]
        exp_logits = np.exp(logits - np.maximum.reduceat(logits, bag_starts)[self.bag])
        self.weights = exp_logits / np.add.reduceat(exp_logits, bag_starts)[self.bag]
        self.means = np.add.reduceat(self.weights[:, None] * hidden, bag_starts)
        self.scores = sigmoid(self.means @ params["output"] + params["output_bias"])


def _build_examples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in filter(len, batches):
        passages, bag_offsets = split_passages(
            batch["text"].to_pylist(), PASSAGE_CHARACTERS
        )
        features = np.vstack(
            [
                passage_features(chunk)
                for chunk in iter_chunks(passages, PASSAGE_CHARACTERS)
            ],
            dtype="f4",
        )
        doc_indices = np.repeat(np.arange(len(batch)), np.diff(bag_offsets))
        yield pa.record_batch(
            {
                "draw": batch["draw"].take(doc_indices),
                "part": np.arange(len(features), dtype=np.int32),
                "label": batch["label"].take(doc_indices),
                "features": pa.ListArray.from_arrays(
                    np.arange(len(features) + 1) * features.shape[1], features.ravel()
                ),
            }
        )
