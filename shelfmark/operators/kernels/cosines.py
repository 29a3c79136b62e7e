"""Cosine similarity and per-seed top-N search for unit vectors; ties are broken by the lowest book id."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from shelfmark.functions.scores import SCORE_TOLERANCE
from shelfmark.operators.kernels.rows import SparseRows, quantise_scores, concat_ranges

MATCH_SCHEMA = "seed_row_id bigint, row_id bigint, score double"
SIGNATURE_SCHEMA = "row_id bigint, order_no bigint, signature array<bigint>"

# Work is split into chunks of about this many products to bound memory and fit in the CPU cache.
_PRODUCTS_PER_BATCH = 100_000
_CELLS_PER_BATCH = 1_000_000

# The index buckets each posting list into this many prefix norm levels, and rounds weights up to this many steps.
_LEVELS = 32
_WEIGHT_STEPS = 2**14

# The minimum partial score a pair needs from the terms that are looked up: this share of the threshold, up to this cap.
_EARNED_SHARE = 0.65
_MOST_EARNED = 0.15


def find_top_matches(seeds: SparseRows, books: SparseRows, n: int) -> pa.Table:
    """Return each seed's top ``n`` books among those that share a term with it. ``books`` must be sorted by id."""
    by_term = np.argsort(books.terms, kind="stable")
    ids = books.ids
    terms = books.terms[by_term]
    book_rows = books.owners[by_term]
    weights = books.weights[by_term]
    starts = np.searchsorted(terms, seeds.terms)
    ends = np.searchsorted(terms, seeds.terms, side="right")
    counts = np.zeros(len(seeds), int)
    match_ids = [ids[:0]]
    match_scores = [weights[:0]]
    for seed in np.flatnonzero(seeds.totals(ends - starts)):
        seed_entries = slice(seeds.starts[seed], seeds.starts[seed + 1])
        spans = list(
            map(slice, starts[seed_entries].tolist(), ends[seed_entries].tolist())
        )
        products = np.concatenate([weights[span] for span in spans])
        products *= np.repeat(
            seeds.weights[seed_entries], ends[seed_entries] - starts[seed_entries]
        )
        scores = np.bincount(
            np.concatenate([book_rows[span] for span in spans]), products
        )
        # The n-th largest per-chunk maximum is a cheap lower bound on the n-th best score.
        maxima = np.maximum.reduceat(
            scores, np.arange(0, len(scores), max(len(scores) // (8 * n), 1))
        )
        threshold = np.sort(maxima)[-n] - SCORE_TOLERANCE if len(maxima) >= n else 0
        candidates = np.flatnonzero(scores > max(threshold, 0))
        top_idx = candidates[
            np.argsort(-quantise_scores(scores[candidates]), kind="stable")[:n]
        ]
        counts[seed] = len(top_idx)
        match_ids.append(ids[top_idx])
        match_scores.append(scores[top_idx])
    return pa.table(
        _to_match_batch(
            np.repeat(seeds.ids, counts),
            np.concatenate(match_ids),
            np.concatenate(match_scores),
        )
    )


class PrefixNormIndex:
    """Inverted index of books, sorted by id, for finding all matches that meet a score threshold.

    An entry's *prefix norm* is the L2 norm of its vector up to and including its term. Shared terms contribute at most
    the product of the two prefix norms at the last of them. Entries with a low prefix norm, which belong to frequent
    terms, are therefore skipped, and only pairs with a high enough partial score on the rest are scored in full.
    """

    def __init__(self, books: SparseRows):
        encoded = pa.array(books.terms).dictionary_encode()
        self._books = books
        self._terms = encoded.dictionary
        self._columns = encoded.indices.to_numpy()
        # The last column is reserved for terms that appear in no book.
        self._width = len(self._terms) + 1
        cells = self._columns.astype(np.int64) * _LEVELS + _quantise_norms(
            _prefix_norms(books)
        )
        order = np.argsort(cells)
        self._bounds = np.concatenate(
            [[0], np.cumsum(np.bincount(cells, minlength=self._width * _LEVELS))]
        )
        self._owners = books.owners.astype(np.int32)[order]
        self._steps = _steps(books.weights)[order]

    def at_least(self, seeds: SparseRows, threshold: float) -> Iterator[pa.RecordBatch]:
        """Yield all matches that score at least ``threshold``, within ``SCORE_TOLERANCE``."""
        pending, num_rows = [], 0
        for seed_idx, book_idx, scores in self._search(
            seeds, np.full(len(seeds), threshold)
        ):
            pending.append((seeds.ids[seed_idx], self._books.ids[book_idx], scores))
            num_rows += len(scores)
            if num_rows >= _PRODUCTS_PER_BATCH:
                yield _concat_matches(pending)
                pending, num_rows = [], 0
        yield _concat_matches(pending)

    def _search(
        self, seeds: SparseRows, thresholds: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield batches of matches as seed indices, book indices and scores, sorted by seed and then book."""
        books = self._books
        thresholds = thresholds - SCORE_TOLERANCE
        min_partial_scores = np.minimum(thresholds * _EARNED_SHARE, _MOST_EARNED)
        min_sums = np.floor(min_partial_scores * _WEIGHT_STEPS**2).astype(np.int32)
        min_norms = (thresholds - min_partial_scores)[seeds.owners] / _prefix_norms(
            seeds
        )
        columns = (
            pc.index_in(seeds.terms, self._terms)
            .fill_null(len(self._terms))
            .to_numpy()
            .astype(np.int64)
        )
        starts = self._bounds[columns * _LEVELS]
        counts = (
            self._bounds[columns * _LEVELS + _quantise_norms(min_norms) + 1] - starts
        ) * (min_norms <= 1)
        costs = seeds.totals(counts).astype(np.int64)
        quantised = _steps(seeds.weights)

        batch_size = max(_CELLS_PER_BATCH // max(len(books), self._width // 4, 1), 1)
        sums = np.zeros(batch_size * len(books), np.int32)
        seed_weights = np.zeros(batch_size * self._width)
        for chunk in split_by_cost(costs, batch_size):
            span = slice(seeds.starts[chunk.start], seeds.starts[chunk.stop])
            rows = seeds.owners[span] - chunk.start
            entries = concat_ranges(starts[span], counts[span])
            cells = (
                np.repeat(
                    np.arange(chunk.stop - chunk.start) * len(books), costs[chunk]
                )
                + self._owners[entries]
            )
            np.add.at(
                sums,
                cells,
                np.repeat(quantised[span], counts[span]) * self._steps[entries],
            )
            candidates = np.sort(
                cells[sums[cells] >= np.repeat(min_sums[chunk], costs[chunk])]
            )
            sums[cells] = 0
            if not len(candidates):
                continue
            seed_idx, book_idx = np.divmod(
                candidates[np.diff(candidates, prepend=-1) > 0], len(books)
            )
            seed_cells = rows * self._width + columns[span]
            np.add.at(seed_weights, seed_cells, seeds.weights[span])
            scores = self._scores(seed_weights, seed_idx, book_idx)
            seed_weights[seed_cells] = 0
            is_match = scores >= thresholds[chunk][seed_idx]
            yield seed_idx[is_match] + chunk.start, book_idx[is_match], scores[is_match]

    def _scores(
        self, seed_weights: np.ndarray, seed_idx: np.ndarray, book_idx: np.ndarray
    ) -> np.ndarray:
        books = self._books
        scores = np.empty(len(book_idx))
        for chunk in split_by_cost(books.lengths[book_idx]):
            lengths = books.lengths[book_idx[chunk]]
            entries = concat_ranges(books.starts[book_idx[chunk]], lengths)
            weights = seed_weights[
                np.repeat(seed_idx[chunk] * self._width, lengths)
                + self._columns[entries]
            ]
            scores[chunk] = np.bincount(
                np.repeat(np.arange(len(lengths)), lengths),
                weights * books.weights[entries],
            )
        return scores


def weighted_minhash_signatures(
    books: SparseRows, num_orders: int, num_hashes: int
) -> pa.RecordBatch:
    """Return a signature per book and sort order: ``num_hashes`` terms, sampled in proportion to squared weight."""
    terms, term_idx = np.unique(books.terms, return_inverse=True)
    inverse_rates = books.weights**-2
    sampled_terms = []
    for salt, factor in (
        np.random.default_rng(0).integers(
            0, 2**64, (num_orders * num_hashes, 2), np.uint64
        )
        | 1
    ):
        mixed = (terms.view(np.uint64) + salt) * factor
        draws = ((mixed ^ mixed >> 32) * factor >> 11) + 1
        hash_values = -np.log(draws / 2**53)[term_idx] * inverse_rates
        is_min = (
            hash_values
            == np.minimum.reduceat(hash_values, books.starts[:-1])[books.owners]
        )
        sampled_terms.append(
            np.maximum.reduceat(books.terms * is_min, books.starts[:-1])
        )
    flat = np.stack(sampled_terms, axis=1).ravel()
    return pa.record_batch(
        {
            "row_id": np.repeat(books.ids, num_orders),
            "order_no": np.tile(np.arange(num_orders), len(books)),
            "signature": pa.ListArray.from_arrays(
                np.arange(0, len(flat) + 1, num_hashes), flat
            ),
        }
    )


def score_pairs(
    pairs: pa.Table, seeds: SparseRows, books: SparseRows
) -> Iterator[pa.RecordBatch]:
    """Yield scores for the given id pairs. ``seeds`` and ``books`` must both be sorted by id."""
    seed_ids = pairs["seed_row_id"].to_numpy()
    row_ids = pairs["row_id"].to_numpy()
    by_seed = np.argsort(seed_ids)
    seed_idx = np.searchsorted(seeds.ids, seed_ids[by_seed])
    book_idx = np.searchsorted(books.ids, row_ids[by_seed])
    for chunk in split_by_cost(books.lengths[book_idx]):
        scores = score_pairs_by_index(seed_idx[chunk], book_idx[chunk], seeds, books)
        yield _to_match_batch(
            seeds.ids[seed_idx[chunk]], books.ids[book_idx[chunk]], scores
        )


def score_pairs_by_index(
    seed_idx: np.ndarray, book_idx: np.ndarray, seeds: SparseRows, books: SparseRows
) -> np.ndarray:
    """Return scores for pairs given as row indices into ``seeds`` and ``books``."""
    scores = np.empty(len(seed_idx))
    for chunk in split_by_cost(books.lengths[book_idx]):
        seed_rows, inverse = np.unique(seed_idx[chunk], return_inverse=True)
        seed_entries = concat_ranges(seeds.starts[seed_rows], seeds.lengths[seed_rows])
        book_entries = concat_ranges(
            books.starts[book_idx[chunk]], books.lengths[book_idx[chunk]]
        )
        pair_idx = np.repeat(np.arange(len(inverse)), books.lengths[book_idx[chunk]])
        seed_keys = _keys(
            np.repeat(np.arange(len(seed_rows)), seeds.lengths[seed_rows]),
            seeds.terms[seed_entries],
        )
        positions, is_shared = _find(
            seed_keys, _keys(inverse[pair_idx], books.terms[book_entries])
        )
        products = (
            seeds.weights[seed_entries[positions[is_shared]]]
            * books.weights[book_entries[is_shared]]
        )
        scores[chunk] = np.bincount(pair_idx[is_shared], products, len(inverse))
    return scores


def _keys(major: np.ndarray, minor: np.ndarray) -> np.ndarray:
    """Pack each (major, minor) pair into one integer key that preserves sort order."""
    return (major << 40) + minor


def _prefix_norms(rows: SparseRows) -> np.ndarray:
    """Return each entry's prefix norm, padded to cover floating-point error in the cumulative sum."""
    squares = np.concatenate([[0], np.cumsum(rows.weights**2)])
    return np.sqrt(
        squares[1:] - np.repeat(squares[rows.starts[:-1]], rows.lengths) + 1e-5
    )


def _quantise_norms(norms: np.ndarray) -> np.ndarray:
    """Bucket prefix norms into levels, with the highest norms in level 0."""
    return np.clip((1 - norms) * _LEVELS, 0, _LEVELS - 1).astype(np.int64)


def _steps(weights: np.ndarray) -> np.ndarray:
    return np.ceil(weights * _WEIGHT_STEPS).astype(np.int32)


def split_by_cost(costs: np.ndarray, max_rows: int = _CELLS_PER_BATCH) -> list[slice]:
    """Split rows into contiguous slices of bounded cost, given the number of products per row."""
    if 0 < len(costs) <= max_rows and costs.sum() <= _PRODUCTS_PER_BATCH:
        return [slice(0, len(costs))]
    cost_boundaries = (
        np.flatnonzero(np.diff(np.cumsum(costs) // _PRODUCTS_PER_BATCH)) + 1
    )
    boundaries = sorted(
        {*range(0, len(costs), max_rows), *cost_boundaries.tolist(), len(costs)}
    )
    return list(map(slice, boundaries, boundaries[1:]))


def _find(
    sorted_keys: np.ndarray, query_keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each query key's insertion point in ``sorted_keys`` and whether it is present."""
    positions = np.searchsorted(sorted_keys, query_keys)
    return positions, np.append(sorted_keys, -1)[positions] == query_keys


def _to_match_batch(
    seed_ids: np.ndarray, row_ids: np.ndarray, scores: np.ndarray
) -> pa.RecordBatch:
    return pa.record_batch(
        {"seed_row_id": seed_ids, "row_id": row_ids, "score": scores.astype(float)}
    )


def _concat_matches(
    parts: list[tuple[np.ndarray, np.ndarray, np.ndarray]],
) -> pa.RecordBatch:
    return _to_match_batch(
        *map(np.concatenate, zip(np.zeros((3, 0), np.int64), *parts))
    )
