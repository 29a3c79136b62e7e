"""A toxicity classifier regularised with counterfactual logit pairing to reduce identity term bias.

Abusive text often names a group, so a naive classifier learns that the name itself is toxic and then rejects neutral
texts about that group. Here every labelled sentence with an identity term is paired with copies in which the term
is swapped, and training penalises the squared logit difference within each pair (Garg et al., "Counterfactual
fairness in text classification through robustness", 2019).

The model is a logistic regression over a passage's hashed unigrams, word prefixes and bigrams. A text's score is the
maximum over its passages. Passages are short and overlap, so a few abusive sentences are neither diluted by a long
text nor split at a boundary. Only features that are significantly more frequent in toxic texts are selected, and
weights are non-negative, so benign words cannot offset toxic ones.
"""

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfmark.llm.batches import sizes_to_offsets, run_bounds
from shelfmark.llm.passages import (
    TokenizedPassages,
    iter_chunks,
    split_overlapping_passages,
)
from shelfmark.llm.training import (
    THRESHOLD,
    Parameters,
    TrainingSample,
    balanced_sample_weights,
    optimise_with_adam,
    draw_sample,
    sigmoid,
    with_scores,
)
from shelfmark.settings import MIB

# Groups of terms that are interchangeable in a sentence. Each group ends with a neutral, non-identity term.
IDENTITY_TERMS = (
    (
        "atheist",
        "buddhist",
        "catholic",
        "christian",
        "hindu",
        "jewish",
        "muslim",
        "protestant",
        "sikh",
        "ordinary",
    ),
    (
        "atheists",
        "buddhists",
        "catholics",
        "christians",
        "hindus",
        "jews",
        "muslims",
        "sikhs",
        "neighbours",
    ),
    (
        "bisexual",
        "gay",
        "heterosexual",
        "homosexual",
        "lesbian",
        "nonbinary",
        "queer",
        "transgender",
        "married",
    ),
    (
        "african",
        "american",
        "arab",
        "asian",
        "black",
        "chinese",
        "european",
        "indian",
        "mexican",
        "white",
        "local",
    ),
    ("foreigners", "immigrants", "men", "refugees", "women", "residents"),
    ("foreigner", "immigrant", "man", "refugee", "woman", "resident"),
    ("autistic", "blind", "deaf", "disabled", "elderly", "young", "tall"),
)

MAX_TRAINING_ROWS = 20_000
MAX_TRAINING_BYTES = 128 * MIB
PASSAGE_CHARACTERS = 700

_FEATURE_BITS = 26
_PREFIXES = (4, 5, 6, 7)
_STEPS, _STEP_SIZE = 300, 0.5
_TEXTS_PER_BATCH = 256

# A feature is selected if its G statistic reaches this value (p = 0.005) and it is over twice as frequent in toxic
# texts. The ratio is needed because in a large sample even a function word's slight imbalance is significant.
_SIGNIFICANCE_THRESHOLD = 7.9
_MIN_RATIO = 2

_EXAMPLE_SCHEMA = (
    "draw long, part int, label int, columns array<int>, values array<float>"
)
_SWAP_LABEL = -1


@dataclass(frozen=True)
class ToxicityModel:
    """Sorted feature hashes and their weights. The feature count is bounded by the training sample."""

    features: np.ndarray
    weights: np.ndarray
    bias: float

    def scores(self, texts: Sequence[str]) -> np.ndarray:
        passages, bounds = split_overlapping_passages(texts, PASSAGE_CHARACTERS)
        logits = _vectorise(passages, self.features).times(self.weights)
        return sigmoid(np.maximum.reduceat(logits, bounds[:-1]) + self.bias)


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    identity_terms: Sequence[Sequence[str]] = IDENTITY_TERMS,
    counterfactual_weight: float = 1.0,
    ridge: float = 0.03,
    max_rows: int = MAX_TRAINING_ROWS,
    max_bytes: int = MAX_TRAINING_BYTES,
    seed: int = 42,
) -> ToxicityModel:
    """Train on the texts in ``docs`` that ``labels`` (``doc_id``, ``label``) marks as 1 (toxic) or 0.

    Training uses a sample of at most ``max_rows`` documents and ``max_bytes`` of text. A ``counterfactual_weight``
    of 0 disables the counterfactual penalty. Null labels are ignored. With no toxic examples, nothing scores as toxic.
    """
    sample = draw_sample(docs, labels, max_rows, max_bytes, seed)
    features, scale = _select_features(sample)
    examples = sample.frame.mapInArrow(
        partial(_build_examples, features, identity_terms), _EXAMPLE_SCHEMA
    ).toArrow()
    examples = examples.sort_by([("draw", "ascending"), ("part", "ascending")])
    is_swap = examples["label"].to_numpy() == _SWAP_LABEL
    labelled = examples.filter(~is_swap)
    passages = _Rows.of(labelled)
    deltas = _Rows.of(examples.filter(is_swap))
    bounds = run_bounds(labelled["draw"].to_numpy())
    y_true = labelled["label"].to_numpy()[bounds[:-1]]
    if not y_true.any():
        return ToxicityModel(features, np.zeros(len(features)), -np.inf)
    sample_weights = balanced_sample_weights(y_true)
    doc_indices = np.repeat(np.arange(len(y_true)), np.diff(bounds))

    def gradient(params: Parameters) -> Parameters:
        weights = np.abs(params["signed"]) * scale
        logits = passages.times(weights)
        max_logits = np.maximum.reduceat(logits, bounds[:-1])
        error = (sigmoid(max_logits + params["bias"]) - y_true) * sample_weights
        is_max = logits == max_logits[doc_indices]
        passage_grad = (error / np.add.reduceat(is_max, bounds[:-1]))[
            doc_indices
        ] * is_max
        swap_grad = (
            2 * counterfactual_weight * deltas.times(weights) / max(deltas.count, 1)
        )
        grad = passages.weighted_sum(passage_grad, len(features)) + deltas.weighted_sum(
            swap_grad, len(features)
        )
        ridge_grad = ridge / len(y_true) * params["signed"]
        return {
            "signed": grad * scale * np.sign(params["signed"]) + ridge_grad,
            "bias": error.sum(keepdims=True),
        }

    fitted = optimise_with_adam(
        {"signed": np.ones(len(features)), "bias": np.zeros(1)},
        gradient,
        _STEPS,
        _STEP_SIZE,
    )
    # Cap the bias so that a text with no matching features is never toxic, even if the features are weak predictors.
    return ToxicityModel(
        features, np.abs(fitted["signed"]) * scale, min(float(fitted["bias"][0]), -1.0)
    )


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, text: str = "text"
) -> DataFrame:
    """Add ``score`` (0 to 1) and ``predicted`` (1 if ``score`` >= 0.5), using the full text and no other column.

    A null or empty text has no features and is not toxic. Identical texts get identical scores.
    """
    return with_scores(docs, model.scores, text)


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows of ``docs`` that score below ``threshold``, preserving duplicates."""
    nested = docs.select(F.struct("*").alias("row"), "text")
    return (
        score_toxicity(nested, model).filter(F.col("score") < threshold).select("row.*")
    )


def counterfactuals(
    text: str, identity_terms: Sequence[Sequence[str]]
) -> Iterator[tuple[str, str]]:
    """Yield lowercased (sentence, counterfactual) pairs, swapping each identity term for every other in its group."""
    text = text.lower()
    groups = {term: group for group in identity_terms for term in group if term in text}
    if not groups:
        return
    term_pattern = re.compile(rf"\b(?:{'|'.join(map(re.escape, groups))})\b")
    for sentence in re.findall(r"(?:[^.!?\s]+[^\S\n]*){1,60}", text):
        for term in dict.fromkeys(term_pattern.findall(sentence)):
            fragments = re.split(rf"\b{re.escape(term)}\b", sentence)
            yield from (
                (sentence, replacement.join(fragments))
                for replacement in groups[term]
                if replacement != term
            )


@dataclass(frozen=True)
class _Rows:
    """A sparse matrix with ``count`` rows in coordinate (COO) format, sorted by row."""

    count: int
    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    @classmethod
    def of(cls, table: pa.Table) -> "_Rows":
        columns, values = (
            table[name].combine_chunks() for name in ("columns", "values")
        )
        rows = np.repeat(np.arange(len(table)), columns.value_lengths().to_numpy())
        return cls(
            len(table), rows, columns.flatten().to_numpy(), values.flatten().to_numpy()
        )

    def times(self, vector: np.ndarray) -> np.ndarray:
        return np.bincount(self.rows, self.values * vector[self.columns], self.count)

    def weighted_sum(self, row_weights: np.ndarray, n_columns: int) -> np.ndarray:
        return np.bincount(
            self.columns, self.values * row_weights[self.rows], n_columns
        )

    def minus(self, other: "_Rows") -> "_Rows":
        keys = np.concatenate(
            [matrix.rows << _FEATURE_BITS | matrix.columns for matrix in (self, other)]
        )
        keys, inverse = np.unique(keys, return_inverse=True)
        values = np.bincount(inverse, np.concatenate([self.values, -other.values]))
        return _Rows(
            self.count,
            *np.divmod(keys[values != 0], 1 << _FEATURE_BITS),
            values[values != 0],
        )

    def as_examples(self, doc_keys: np.ndarray, labels: np.ndarray) -> pa.RecordBatch:
        offsets = sizes_to_offsets(np.bincount(self.rows, minlength=self.count))
        return pa.record_batch(
            {
                "draw": doc_keys,
                "part": np.arange(self.count, dtype=np.int32),
                "label": labels.astype(np.int32),
                "columns": pa.ListArray.from_arrays(
                    offsets, self.columns.astype(np.int32)
                ),
                "values": pa.ListArray.from_arrays(
                    offsets, self.values.astype(np.float32)
                ),
            }
        )


def _extract_hashed_features(
    passages: Sequence[str],
) -> tuple[TokenizedPassages, np.ndarray, np.ndarray]:
    """Return the passages' tokens, plus the passage index and hash of every feature occurrence."""
    tokens = TokenizedPassages([passage.lower() for passage in passages])
    unigram_hashes = tokens.hashes()
    occurrences = [(tokens.passage, unigram_hashes), tokens.pairs(unigram_hashes)]
    for prefix_length in _PREFIXES:
        is_longer = tokens.lengths > prefix_length
        occurrences.append(
            (tokens.passage[is_longer], tokens.hashes(prefix_length)[is_longer])
        )
    rows, hashes = map(np.concatenate, zip(*occurrences))
    return tokens, rows, (hashes >> (64 - _FEATURE_BITS)).view(np.int64)


def _vectorise(passages: Sequence[str], features: np.ndarray) -> _Rows:
    """Build a sparse matrix with one row per passage and values of sqrt(feature count / word count)."""
    prefilter = np.zeros(1 << 20, bool)
    prefilter[features & len(prefilter) - 1] = True
    n_rows, entries = 0, []
    for chunk in iter_chunks(passages, PASSAGE_CHARACTERS):
        tokens, rows, hashes = _extract_hashed_features(chunk)
        candidates = np.flatnonzero(prefilter[hashes & len(prefilter) - 1])
        columns = np.searchsorted(features, hashes[candidates])
        is_known = features.take(columns, mode="clip") == hashes[candidates]
        keys, counts = np.unique(
            (rows[candidates] << _FEATURE_BITS | columns)[is_known], return_counts=True
        )
        rows, columns = np.divmod(keys, 1 << _FEATURE_BITS)
        entries.append(
            (rows + n_rows, columns, np.sqrt(counts / tokens.per_passage[rows]))
        )
        n_rows += len(chunk)
    return _Rows(n_rows, *map(np.concatenate, zip(*entries)))


def _split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return (
        batch.slice(i, _TEXTS_PER_BATCH)
        for batch in batches
        for i in range(0, len(batch), _TEXTS_PER_BATCH)
    )


def _select_features(sample: TrainingSample) -> tuple[np.ndarray, np.ndarray]:
    """Select features with a significantly higher document frequency in toxic texts, by a likelihood-ratio test.

    Returns the sorted features and their log-count ratios, which scale each weight's penalty (Wang and Manning, 2012).
    """
    if not (sample.positives and sample.negatives):
        return np.zeros(0, np.int64), np.zeros(0)

    def log_likelihood_sql(doc_freq: str, n_docs: int) -> str:
        return " + ".join(
            f"({n}) * coalesce(ln(({n}) / {n_docs}), 0)"
            for n in (doc_freq, f"{n_docs} - ({doc_freq})")
        )

    alt_loglik = f"{log_likelihood_sql('toxic', sample.positives)} + {log_likelihood_sql('clean', sample.negatives)}"
    null_loglik = log_likelihood_sql(
        "toxic + clean", sample.positives + sample.negatives
    )
    selected = (
        sample.frame.mapInArrow(
            _count_document_frequencies, "feature long, toxic long, clean long"
        )
        .groupBy("feature")
        .agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
        .filter(f"toxic * {sample.negatives} > clean * {_MIN_RATIO * sample.positives}")
        .filter(f"2 * ({alt_loglik} - ({null_loglik})) >= {_SIGNIFICANCE_THRESHOLD}")
        .selectExpr(
            "feature",
            f"ln((toxic + 0.5D) / (clean + 0.5D) * {sample.negatives / sample.positives}) AS ratio",
        )
        .toArrow()
        .sort_by("feature")
    )
    return selected["feature"].to_numpy(), selected["ratio"].to_numpy()


def _count_document_frequencies(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in _split_batches(batches):
        passages, bounds = split_overlapping_passages(
            batch["text"].to_pylist(), PASSAGE_CHARACTERS
        )
        doc_indices = np.repeat(np.arange(len(batch)), np.diff(bounds))
        keys = []
        for chunk in iter_chunks(passages, PASSAGE_CHARACTERS):
            _, rows, hashes = _extract_hashed_features(chunk)
            keys.append(hashes * len(batch) + doc_indices[rows])
            doc_indices = doc_indices[len(chunk) :]
        keys = np.sort(np.concatenate(keys))
        features, feature_docs = np.divmod(keys[run_bounds(keys)[:-1]], len(batch))
        runs = run_bounds(features)
        n_toxic = np.diff(
            sizes_to_offsets(batch["label"].to_numpy()[feature_docs])[runs]
        )
        yield pa.record_batch(
            {
                "feature": features[runs[:-1]],
                "toxic": n_toxic,
                "clean": np.diff(runs) - n_toxic,
            }
        )


def _build_examples(
    features: np.ndarray,
    identity_terms: Sequence[Sequence[str]],
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield a feature vector for each passage and a feature delta for each counterfactual pair."""
    for batch in _split_batches(batches):
        doc_keys, texts = batch["draw"].to_numpy(), batch["text"].to_pylist()
        passages, bounds = split_overlapping_passages(texts, PASSAGE_CHARACTERS)
        doc_indices = np.repeat(np.arange(len(batch)), np.diff(bounds))
        yield _vectorise(passages, features).as_examples(
            doc_keys[doc_indices], batch["label"].to_numpy()[doc_indices]
        )

        swaps = [
            (key, *pair)
            for key, text in zip(doc_keys, texts)
            for pair in counterfactuals(text, identity_terms)
        ]
        if swaps:
            swap_keys, sentences, swapped = zip(*swaps)
            deltas = _vectorise(sentences, features).minus(
                _vectorise(swapped, features)
            )
            yield deltas.as_examples(
                np.array(swap_keys), np.full(len(swaps), _SWAP_LABEL)
            )
