"""Incremental top-N cosine search over a stream of book blocks; ties are broken by the lowest book id.

The most frequent terms account for most weight products but contribute little to a score. Each seed therefore skips
a *prefix* (or head) of them, which grows with its score threshold. Two prefixes contribute at most the product of
their L2 norms. With weights quantised upwards to small integers, this gives a cheap upper bound on every score, and
only pairs whose bound meets the threshold are scored exactly.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from shelfmark.functions.scores import SCORE_TOLERANCE
from shelfmark.operators.kernels.cosines import split_by_cost, score_pairs_by_index
from shelfmark.operators.kernels.rows import SparseRows, quantise_scores, concat_ranges

LIST_SCHEMA = "seed_row_id bigint, row_ids array<bigint>, scores array<double>"

# A prefix ends at the last of these term ids where a typical pair's prefix bound is within a share of the threshold.
_PREFIX_ENDS = np.array([0, 16, 32, 48, 64, 96, 128, 192, 256, 384, 512])

# A longer prefix saves products but prunes fewer books. After each block, every seed's share is adjusted by one step
# towards this target number of products per candidate. This affects only performance, never the result.
_LEAST_SHARE = 0.1
_FIRST_SHARE = 0.35
_MOST_SHARE = 0.9
_SHARE_STEP = 1.1
_PRODUCTS_PER_CANDIDATE = 100

_WEIGHT_STEPS = 200
_CANDIDATES_PER_BATCH = 10_000

# Few bounds meet the threshold, so books are first scanned in groups of this size, with flags read as one integer.
_GROUP_SIZE = 8

# Scanning this many bounds sequentially costs about as much as one product.
_BOUNDS_PER_PRODUCT = 32


class TermIndex:
    """Inverted index of a block of books, with one column per term and a final empty column for unknown terms."""

    def __init__(self, books: SparseRows):
        self.books = books
        # Rounding up increases a vector's norm by at most the square root of its entry count, so no sum overflows.
        max_norm = _WEIGHT_STEPS + math.isqrt(books.lengths.max(initial=0)) + 2
        self.sum_type = np.min_scalar_type(max_norm**2)

        quantised = _steps(books.weights)
        index_bits = len(books.terms).bit_length()
        keys = np.sort(books.terms << index_bits | np.arange(len(books.terms)))
        order = keys & (1 << index_bits) - 1
        term_starts = np.flatnonzero(np.diff(keys >> index_bits, prepend=-1))
        offsets = np.append(term_starts, [len(keys)] * 2)
        self._terms = keys[term_starts] >> index_bits
        self.counts = np.diff(offsets)
        self._owners = _pack_runs(books.owners[order], offsets)
        self._steps = _pack_runs(quantised[order].astype(self.sum_type), offsets)

        self.heads = np.pad(
            _prefix_norms(books).astype(self.sum_type),
            [(0, 0), (0, -len(books) % _GROUP_SIZE)],
        )
        self.typical_heads = np.sqrt((self.heads**2).sum(axis=1) / max(len(books), 1))
        frequent = np.flatnonzero(books.terms < _PREFIX_ENDS[-1])
        self.head_steps = np.zeros(len(books) * _PREFIX_ENDS[-1], np.uint8)
        self.head_steps[
            books.owners[frequent] * _PREFIX_ENDS[-1] + books.terms[frequent]
        ] = quantised[frequent]

    def columns_of(self, terms: np.ndarray) -> np.ndarray:
        positions = np.searchsorted(self._terms, terms)
        return np.where(
            np.append(self._terms, -1)[positions] == terms, positions, len(self._terms)
        )

    def postings(self, columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated posting lists of ``columns`` as book indices and quantised weights."""
        return _concat_runs(self._owners[columns], np.int64), _concat_runs(
            self._steps[columns], self.sum_type
        )


class TopNLists:
    """The running top ``n`` books for each seed, among those that share a term with it."""

    def __init__(self, seeds: SparseRows, n: int):
        self._seeds, self._n = seeds, n
        self._terms, self._term_places = np.unique(seeds.terms, return_inverse=True)
        self._steps = _steps(seeds.weights)
        self._heads = _prefix_norms(seeds)
        self._shares = np.full(len(seeds), _FIRST_SHARE)
        self._ids = np.zeros((len(seeds), n), np.int64)
        self._scores = np.full((len(seeds), n), -1.0)

    def offer(self, block: TermIndex) -> None:
        """Update the lists with a block of books. No book may have appeared in an earlier block."""
        columns = block.columns_of(self._terms)[self._term_places]
        thresholds = self._floors(block, columns) - SCORE_TOLERANCE
        for seed_idx, book_idx in self._candidates(block, columns, thresholds):
            scores = score_pairs_by_index(seed_idx, book_idx, self._seeds, block.books)
            is_match = scores >= thresholds[seed_idx]
            self._enter(
                seed_idx[is_match],
                block.books.ids[book_idx[is_match]],
                scores[is_match],
            )

    def result(self) -> pa.RecordBatch:
        filled = self._scores > 0
        offsets = np.concatenate([[0], np.cumsum(filled.sum(axis=1))])
        ids, scores = (
            pa.ListArray.from_arrays(offsets, values[filled])
            for values in (self._ids, self._scores)
        )
        return pa.record_batch(
            {"seed_row_id": self._seeds.ids, "row_ids": ids, "scores": scores}
        )

    def _floors(self, block: TermIndex, columns: np.ndarray) -> np.ndarray:
        """Return a lower bound on each list's final n-th score. Unfilled lists probe likely matches in the block."""
        thresholds = self._scores[:, -1].copy()
        num_probes = 2 * self._n
        chunk_size = len(block.books) // num_probes
        if not chunk_size or (thresholds > 0).all():
            return thresholds
        needs_probe = (thresholds < 0) & (
            self._seeds.totals(block.counts[columns]) > 4 * num_probes
        )
        sums = np.zeros(len(block.books), block.sum_type)
        probes = np.zeros((len(thresholds), num_probes), np.int64)
        for seed, book_rows, products in self._products(
            block, columns, needs_probe, needs_probe[self._seeds.owners]
        ):
            sums.fill(0)
            np.add.at(sums, book_rows, products)
            probes[seed] = (
                sums[: num_probes * chunk_size]
                .reshape(num_probes, chunk_size)
                .argmax(axis=1)
            )
        book_idx = (probes[needs_probe] + np.arange(num_probes) * chunk_size).ravel()
        scores = score_pairs_by_index(
            np.flatnonzero(needs_probe).repeat(num_probes),
            book_idx,
            self._seeds,
            block.books,
        )
        thresholds[needs_probe] = np.sort(scores.reshape(-1, num_probes))[:, -self._n]
        return thresholds

    def _candidates(
        self, block: TermIndex, columns: np.ndarray, thresholds: np.ndarray
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield batches of seed and book indices for the pairs that may meet the seed's threshold."""
        seeds = self._seeds
        scan_cost = len(block.books) // _BOUNDS_PER_PRODUCT
        min_sums = np.maximum(thresholds * _WEIGHT_STEPS**2, 1).astype(block.sum_type)
        costs = seeds.totals(block.counts[columns])
        levels = (
            self._heads * block.typical_heads[:, None] <= self._shares * min_sums
        )[1:].sum(axis=0) * (costs > scan_cost)
        prefix_norms = self._heads[levels, np.arange(len(seeds))].astype(block.sum_type)
        in_prefix = seeds.terms < np.repeat(_PREFIX_ENDS[levels], seeds.lengths)
        prefix_sizes = np.bincount(seeds.owners[in_prefix], minlength=len(seeds))

        def prune_candidates(pending: list[tuple]) -> Iterator[tuple[np.ndarray, ...]]:
            """Filter on a tighter bound, replacing the product of the prefix norms with the prefix dot product."""
            group_seeds, groups, bounds = zip(*pending)
            group_seeds = np.repeat(group_seeds, list(map(len, groups)))
            groups = np.concatenate(groups)
            bounds = np.concatenate(bounds)
            hits = np.flatnonzero(bounds >= min_sums[group_seeds, None])
            hit_rows = hits // _GROUP_SIZE
            pairs = (
                group_seeds[hit_rows],
                (groups[hit_rows] - hit_rows) * _GROUP_SIZE + hits,
                bounds.take(hits),
            )
            for chunk in split_by_cost(prefix_sizes[pairs[0]]):
                seed_idx, book_idx, upper = (values[chunk] for values in pairs)
                sizes = prefix_sizes[seed_idx]
                entries = concat_ranges(seeds.starts[seed_idx], sizes)
                book_weights = block.head_steps.take(
                    np.repeat(book_idx * _PREFIX_ENDS[-1], sizes)
                    + seeds.terms.take(entries)
                )
                cumulative = np.concatenate(
                    [
                        [0],
                        np.cumsum(
                            book_weights.astype(np.int64) * self._steps.take(entries)
                        ),
                    ]
                )
                dots = np.diff(cumulative[np.cumsum(sizes)], prepend=0)
                mask = (
                    upper
                    - prefix_norms[seed_idx] * block.heads[levels[seed_idx], book_idx]
                    + dots
                    >= min_sums[seed_idx]
                )
                yield seed_idx[mask], book_idx[mask]

        sums, pending, num_pending = (
            np.zeros(block.heads.shape[1], block.sum_type),
            [],
            0,
        )
        is_candidate = np.zeros(len(sums), bool)
        is_selective = np.zeros(len(seeds), bool)
        grouped_sums = sums.reshape(-1, _GROUP_SIZE)
        grouped_flags = is_candidate.view(f"u{_GROUP_SIZE}")
        for seed, book_rows, products in self._products(
            block, columns, costs > 0, ~in_prefix
        ):
            if costs[seed] > scan_cost:
                np.multiply(block.heads[levels[seed]], prefix_norms[seed], out=sums)
                np.add.at(sums, book_rows, products)
                np.greater_equal(sums, min_sums[seed], out=is_candidate)
                hit_groups = grouped_flags.astype(bool).nonzero()[0]
            else:
                grouped_sums[book_rows // _GROUP_SIZE] = 0
                np.add.at(sums, book_rows, products)
                hit_groups = book_rows[sums[book_rows] >= min_sums[seed]] // _GROUP_SIZE
                hit_groups = (
                    np.unique(hit_groups) if len(hit_groups) > 1 else hit_groups
                )
            pending.append((seed, hit_groups, grouped_sums.take(hit_groups, axis=0)))
            is_selective[seed] = len(hit_groups) * _PRODUCTS_PER_CANDIDATE <= len(
                book_rows
            )
            num_pending += len(hit_groups)
            if num_pending >= _CANDIDATES_PER_BATCH:
                yield from prune_candidates(pending)
                pending, num_pending = [], 0
        if num_pending:
            yield from prune_candidates(pending)
        new_shares = np.where(
            is_selective, self._shares * _SHARE_STEP, self._shares / _SHARE_STEP
        )
        self._shares = new_shares.clip(_LEAST_SHARE, _MOST_SHARE)

    def _products(
        self,
        block: TermIndex,
        columns: np.ndarray,
        seed_mask: np.ndarray,
        entry_mask: np.ndarray,
    ) -> Iterator[tuple]:
        """Yield each seed in ``seed_mask`` with book indices and weight products for its entries in ``entry_mask``."""
        entries = np.flatnonzero(entry_mask)
        seed_idx = np.flatnonzero(seed_mask)
        columns = columns[entries]
        quantised = self._steps[entries].astype(block.sum_type)
        counts = block.counts[columns]
        offsets = np.concatenate([[0], np.cumsum(counts)])
        starts, ends = (
            np.searchsorted(entries, self._seeds.starts[indices])
            for indices in (seed_idx, seed_idx + 1)
        )
        for chunk in split_by_cost(offsets[ends] - offsets[starts]):
            span = slice(starts[chunk.start], ends[chunk.stop - 1])
            book_rows, products = block.postings(columns[span])
            products = products * np.repeat(quantised[span], counts[span])
            lows, highs = (
                (offsets[edges[chunk]] - offsets[span.start]).tolist()
                for edges in (starts, ends)
            )
            for seed, low, high in zip(seed_idx[chunk].tolist(), lows, highs):
                yield seed, book_rows[low:high], products[low:high]

    def _enter(self, seed_idx: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> None:
        changed, new_counts = np.unique(seed_idx, return_counts=True)
        ids = np.append(self._ids[changed], ids)
        scores = np.append(self._scores[changed], scores)
        order = np.lexsort(
            (
                ids,
                -quantise_scores(scores),
                np.append(changed.repeat(self._n), seed_idx),
            )
        )
        sizes = new_counts + self._n
        top_idx = order[(np.cumsum(sizes) - sizes)[:, None] + np.arange(self._n)]
        self._ids[changed], self._scores[changed] = ids[top_idx], scores[top_idx]


def _pack_runs(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Pack each run between ``offsets`` as bytes, so it can be gathered whole rather than element by element."""
    buffers = [None, pa.py_buffer(offsets * values.itemsize), pa.py_buffer(values)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).to_numpy(
        zero_copy_only=False
    )


def _concat_runs(runs: np.ndarray, dtype: np.dtype) -> np.ndarray:
    return np.frombuffer(b"".join(runs.tolist()), dtype)


def _prefix_norms(rows: SparseRows) -> np.ndarray:
    """Return the L2 norm of each prefix, quantised upwards, with shape (prefix ends, rows)."""
    frequent = np.flatnonzero(rows.terms < _PREFIX_ENDS[-1])
    first_prefix = np.searchsorted(
        _PREFIX_ENDS, np.arange(_PREFIX_ENDS[-1]), side="right"
    )
    cells = first_prefix[rows.terms[frequent]] * len(rows) + rows.owners[frequent]
    squares = np.bincount(
        cells, rows.weights[frequent] ** 2, len(_PREFIX_ENDS) * len(rows)
    )
    return _steps(np.sqrt(squares.reshape(len(_PREFIX_ENDS), len(rows)).cumsum(axis=0)))


def _steps(weights: np.ndarray) -> np.ndarray:
    return np.ceil(weights * _WEIGHT_STEPS).astype(np.uint8)
