"""Batched passage splitting, tokenisation and word hashing."""

import re
import unicodedata
from collections.abc import Iterator, Sequence
from enum import IntEnum
from itertools import pairwise

import numpy as np

from shelfmark.llm.batches import sizes_to_offsets
from shelfmark.llm.components import mix64


class CharClass(IntEnum):
    (
        LOWER,
        UPPER,
        OTHER_LETTER,
        DIGIT,
        SPACE,
        LINE_BREAK,
        FULL_STOP,
        PAUSE,
        EXCLAMATION,
        SYMBOL,
    ) = range(10)


def _classify_char(char: str) -> CharClass:
    punctuation_classes = {
        "\n": CharClass.LINE_BREAK,
        ".。": CharClass.FULL_STOP,
        ",;:、": CharClass.PAUSE,
        "!?": CharClass.EXCLAMATION,
    }
    category_classes = {
        "Ll": CharClass.LOWER,
        "Lu": CharClass.UPPER,
        "L": CharClass.OTHER_LETTER,
        "M": CharClass.OTHER_LETTER,
        "N": CharClass.DIGIT,
    }
    category = unicodedata.category(char)
    if category[0] in category_classes:
        return category_classes.get(category, category_classes[category[0]])
    return next(
        (
            char_class
            for chars, char_class in punctuation_classes.items()
            if char in chars
        ),
        CharClass.SPACE if char.isspace() else CharClass.SYMBOL,
    )


# Code points beyond the lookup table (mostly emoji) are clipped to its last entry, which is SYMBOL.
_CHAR_CLASSES = np.array(
    [_classify_char(chr(code_point)) for code_point in range(0x10000)], np.uint8
)
_HASH_BASE = 0x9E3779B97F4A7C15
_CHARACTERS_PER_CHUNK = 1 << 18
_WHITESPACE_PATTERN = re.compile(r"\s")


def split_passages(
    texts: Sequence[str], passage_length: int
) -> tuple[list[str], np.ndarray]:
    """Split each text at whitespace into evenly sized passages of about ``passage_length`` characters or fewer.

    Returns all passages and the offsets that delimit each text. No characters are dropped, and an empty text
    yields one passage.
    """
    passages, passage_counts = [], []
    for text in texts:
        num_passages = max(-(-len(text) // passage_length), 1)
        start = 0
        for i in range(1, num_passages):
            target_offset = i * len(text) // num_passages
            match = _WHITESPACE_PATTERN.search(
                text, target_offset, target_offset + passage_length // 4
            )
            passages.append(
                text[start : (start := match.end() if match else target_offset)]
            )
        passages.append(text[start:])
        passage_counts.append(num_passages)
    return passages, sizes_to_offsets(np.array(passage_counts))


def split_overlapping_passages(
    texts: Sequence[str], passage_length: int
) -> tuple[list[str], np.ndarray]:
    """Split texts like ``split_passages``, but with 50% overlap so that every split point falls inside a passage."""
    halves, offsets = split_passages(texts, passage_length // 2)
    passages = []
    for start, end in pairwise(offsets):
        passages += [
            first + second for first, second in pairwise(halves[start:end])
        ] or [halves[start]]
    return passages, sizes_to_offsets(np.maximum(np.diff(offsets) - 1, 1))


def iter_chunks(
    passages: Sequence[str], passage_length: int
) -> Iterator[Sequence[str]]:
    """Iterate over passages in chunks to keep intermediate arrays small regardless of text length."""
    chunk_size = max(_CHARACTERS_PER_CHUNK // passage_length, 1)
    return (
        passages[start : start + chunk_size]
        for start in range(0, len(passages), chunk_size)
    )


class TokenizedPassages:
    """Character classes and word spans of concatenated passages. A word is a run of letters and digits."""

    def __init__(self, passages: Sequence[str]):
        self.count = len(passages)
        self.sizes = np.fromiter(map(len, passages), np.int64, self.count) + 1
        code_points = np.frombuffer(
            (" ".join(passages) + " ").encode("utf-32-le"), np.uint32
        )
        self.kinds = _CHAR_CLASSES.take(code_points, mode="clip")

        boundaries = np.flatnonzero(
            np.diff(self.kinds <= CharClass.DIGIT, prepend=False)
        )
        self.starts = boundaries[::2]
        self.lengths = boundaries[1::2] - boundaries[::2]
        self.per_passage = np.diff(
            np.searchsorted(self.starts, sizes_to_offsets(self.sizes))
        )
        self.passage = np.repeat(np.arange(self.count), self.per_passage)

        # A substring's polynomial hash is the difference of two prefix sums, rescaled to cancel its start offset.
        self._sums = np.concatenate(
            [
                np.zeros(1, np.uint64),
                np.cumsum(code_points * _powers(_HASH_BASE, len(code_points))),
            ]
        )
        self._scale = _powers(pow(_HASH_BASE, -1, 1 << 64), len(code_points))[
            self.starts
        ]

    def hashes(self, prefix_length: int | None = None) -> np.ndarray:
        """Hash each word, or only its first ``prefix_length`` characters."""
        ends = self.starts + (
            self.lengths
            if prefix_length is None
            else np.minimum(self.lengths, prefix_length)
        )
        return mix64(
            (self._sums[ends] - self._sums[self.starts]) * self._scale
            + np.uint64(prefix_length or 0)
        )

    def pairs(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the passage index and hash of each word bigram within a passage."""
        same_passage = self.passage[1:] == self.passage[:-1]
        return (
            self.passage[1:][same_passage],
            mix64(hashes[:-1] * np.uint64(_HASH_BASE) + hashes[1:])[same_passage],
        )


def _powers(base: int, count: int) -> np.ndarray:
    """Return ``base ** i`` modulo 2 ** 64 for each ``i`` in ``range(count)``."""
    low_powers = np.array(
        [pow(base, exponent, 1 << 64) for exponent in range(256)], np.uint64
    )
    high_powers = np.cumprod(np.full(count // 256, pow(base, 256, 1 << 64), np.uint64))
    return np.concatenate([low_powers, np.outer(high_powers, low_powers).ravel()])[
        :count
    ]
