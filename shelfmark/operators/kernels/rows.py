"""A batch of term vectors in compressed sparse row (CSR) format."""

from functools import cached_property

import numpy as np
import pyarrow as pa

from shelfmark.functions.scores import SCORE_SCALE


class SparseRows:
    """Sparse vectors where row ``i`` has ``lengths[i]`` entries of ``terms`` and ``weights`` at offset ``starts[i]``."""

    def __init__(self, batch: pa.RecordBatch | pa.Table):
        columns = (
            pa.table(batch)
            .select(["row_id", "term_ids", "weights"])
            .combine_chunks()
            .columns
        )
        ids, terms, weights = (
            column.chunk(0) if len(column) else pa.array([], column.type)
            for column in columns
        )
        self.ids = ids.to_numpy()
        self.lengths = terms.value_lengths().to_numpy()
        self.starts = np.concatenate([[0], np.cumsum(self.lengths)])
        self.terms = terms.flatten().to_numpy()
        self.weights = weights.flatten().to_numpy()

    def __len__(self) -> int:
        return len(self.ids)

    @cached_property
    def owners(self) -> np.ndarray:
        """The row index of each entry."""
        return np.repeat(np.arange(len(self)), self.lengths)

    def renumber_terms(self) -> np.ndarray:
        """Dictionary-encode the terms in place, starting at 0, and return the original id for each code."""
        encoded = pa.array(self.terms).dictionary_encode()
        self.terms = encoded.indices.to_numpy().astype(np.int64)
        return encoded.dictionary.to_numpy()

    def totals(self, entry_values: np.ndarray) -> np.ndarray:
        sums = np.zeros(len(self))
        non_empty = self.lengths > 0
        sums[non_empty] = np.add.reduceat(entry_values, self.starts[:-1][non_empty])
        return sums


def quantise_scores(scores: np.ndarray) -> np.ndarray:
    return np.rint(scores * SCORE_SCALE)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + length)`` into one array."""
    return np.repeat(starts - np.cumsum(lengths) + lengths, lengths) + np.arange(
        lengths.sum()
    )
