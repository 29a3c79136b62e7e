"""Byte-level BPE encoding and decoding over Arrow batches, using the ``tokenizers`` library.

The library operates on characters, so a fixed table maps each byte to a printable character. Decoding inverts the
mapping and concatenates the bytes before parsing them as UTF-8, since a token may contain a partial character.

Most words in a batch are duplicates, so the batch is split at guaranteed pre-tokenizer boundaries, each distinct
word is encoded once, and the token ids are gathered by dictionary index. No shuffle is required.
"""

import base64
import os
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer, models, pre_tokenizers

from shelfmark.functions.columns import quoted
from shelfmark.llm.batches import (
    BATCH_BYTES,
    ArrayFunction,
    map_slices,
    sizes_to_offsets,
)
from shelfmark.llm.corpus import valid_text

OUTPUTS = {
    "n_tokens": "long",
    "token_ids": "array<int>",
    "packed_ids": "binary",
    "offsets": "array<struct<start: int, end: int>>",
    "decoded_bytes": "binary",
}

_WORDS_PER_SEQUENCE = 128
_SEQUENCES_PER_CALL = 256
_REPLACEMENT = "\ufffd".encode()

# Bytes that map to their own code point: the visible Latin-1 characters.
_VISIBLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]

# Lookup table of bytes that can start a UTF-8 whitespace character.
_IS_WHITESPACE_LEAD_BYTE = np.isin(
    np.arange(256), [*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3]
)


def bytes_to_unicode() -> dict[int, str]:
    """Map each byte to a printable character. Invisible bytes get consecutive code points starting at 256."""
    invisible = sorted(set(range(256)) - set(_VISIBLE_BYTES))
    return {byte: chr(byte) for byte in _VISIBLE_BYTES} | {
        byte: chr(256 + i) for i, byte in enumerate(invisible)
    }


@dataclass(frozen=True)
class Vocabulary:
    """A tokenizer without special tokens, serialized as ``tokenizers`` JSON. Its size is independent of the corpus.

    Text is pre-tokenized with the library's byte-level regex, and each match is encoded independently::

        's|'t|'re|'ve|'m|'ll|'d| ?\\p{L}+| ?\\p{N}+| ?[^\\s\\p{L}\\p{N}]+|\\s+(?!\\S)|\\s+
    """

    json: str

    @classmethod
    def from_ranks(cls, path: str) -> "Vocabulary":
        """Load a ``.tiktoken`` file. Each line contains a Base64-encoded token and its rank, which is also its id.

        The format has no merge list: two tokens merge if their concatenation is a token, lowest rank first.
        """
        byte_to_char = bytes_to_unicode()
        lines = (line.split() for line in Path(path).read_bytes().splitlines() if line)
        ranks = {
            base64.b64decode(token).decode("latin-1").translate(byte_to_char): int(rank)
            for token, rank in lines
        }
        merges = [
            (token[:i], token[i:])
            for token in sorted(ranks, key=ranks.get)
            for i in range(1, len(token))
            if token[:i] in ranks and token[i:] in ranks
        ]
        tokenizer = Tokenizer(models.BPE(ranks, merges, ignore_merges=True))
        tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(
            add_prefix_space=False, use_regex=True
        )
        return cls(tokenizer.to_str())


def encode(
    docs: DataFrame,
    vocabulary: Vocabulary,
    outputs: Sequence[str] = ("token_ids", "offsets"),
    text_col: str = "text",
) -> DataFrame:
    """Tokenize each text without truncation and add the columns listed in ``outputs``:

    * ``n_tokens``, ``token_ids`` and ``packed_ids`` (the ids packed as little-endian unsigned 32-bit integers);
    * ``offsets``: each token's code point span, end exclusive. Spans overlap when tokens share a character;
    * ``decoded_bytes``: the ids decoded back to bytes, for verifying a lossless round trip.

    Null text is treated as empty and yields no tokens. Rows are encoded independently, regardless of other columns.
    """

    def make_encoder() -> ArrayFunction:
        codec = _Codec(vocabulary)

        def encode_batch(texts: pa.Array) -> pa.Array:
            ids, bounds = codec.encode(texts)
            builders = {
                "n_tokens": lambda: pa.array(np.diff(bounds), pa.int64()),
                "token_ids": lambda: pa.ListArray.from_arrays(bounds, ids),
                "packed_ids": lambda: _to_binary_array(
                    ids.astype("<u4").view(np.uint8), 4 * bounds
                ),
                "offsets": lambda: codec.offsets(texts, ids, bounds),
                "decoded_bytes": lambda: codec.decode(ids, bounds),
            }
            return pa.StructArray.from_arrays(
                [builders[name]() for name in outputs], list(outputs)
            )

        return encode_batch

    fields = ", ".join(f"{name}: {OUTPUTS[name]}" for name in outputs)
    result = map_slices(
        valid_text(quoted(text_col)), make_encoder, f"struct<{fields}>", BATCH_BYTES
    )
    return docs.withColumns({name: result[name] for name in outputs})


def decode(
    df: DataFrame, vocabulary: Vocabulary, token_ids_col: str = "token_ids"
) -> DataFrame:
    """Decode token ids, adding ``decoded_bytes`` (lossless) and ``decoded_text`` columns.

    If a token sequence starts or ends mid-character, the text has U+FFFD there, but the bytes of consecutive
    sequences still concatenate correctly. A null array decodes to empty bytes, and a null or unknown id to U+FFFD.
    """

    def make_decoder() -> ArrayFunction:
        codec = _Codec(vocabulary)

        def decode_batch(sequences: pa.Array) -> pa.Array:
            bounds = sizes_to_offsets(sequences.value_lengths().fill_null(0).to_numpy())
            decoded_bytes = codec.decode(
                sequences.flatten().fill_null(-1).to_numpy(), bounds
            )
            texts = pa.array(
                [
                    content.decode(errors="replace")
                    for content in decoded_bytes.to_pylist()
                ]
            )
            return pa.StructArray.from_arrays(
                [decoded_bytes, texts], ["decoded_bytes", "decoded_text"]
            )

        return decode_batch

    ids = F.col(quoted(token_ids_col)).cast("array<long>")
    result = map_slices(
        ids,
        make_decoder,
        "struct<decoded_bytes: binary, decoded_text: string>",
        BATCH_BYTES,
    )
    return df.withColumns(
        {name: result[name] for name in ("decoded_bytes", "decoded_text")}
    )


class _Codec:
    """Batch BPE encoder and decoder. Token ids are stored in one flat array, with row offsets in ``bounds``."""

    def __init__(self, vocabulary: Vocabulary):
        # Disable tokenizer parallelism because Spark already runs one task per core.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self._tokenizer = Tokenizer.from_str(vocabulary.json)
        char_to_byte = {ord(char): byte for byte, char in bytes_to_unicode().items()}
        ranks = self._tokenizer.get_vocab()
        id_to_bytes = {
            rank: token.translate(char_to_byte).encode("latin-1")
            for token, rank in ranks.items()
        }
        self._unknown = max(id_to_bytes) + 1
        self._bytes = pa.array(
            [id_to_bytes.get(rank, _REPLACEMENT) for rank in range(self._unknown + 1)]
        )
        self._lengths = np.diff(_get_string_buffers(self._bytes)[1])

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        content, text_bounds = _get_string_buffers(texts)
        split_mask = _safe_split_mask(content)
        split_mask[text_bounds] = True
        word_bounds = np.flatnonzero(split_mask)
        words = _to_binary_array(content, word_bounds).dictionary_encode()
        ids_per_word = self._encode_words(words.dictionary).take(words.indices)
        bounds = ids_per_word.offsets.to_numpy()[
            np.searchsorted(word_bounds, text_bounds)
        ]
        return ids_per_word.values.to_numpy(), bounds.astype(np.int64)

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        """Encode words, concatenating them at safe split points to reduce the tokenizer's per-sequence overhead."""
        content, bounds = _get_string_buffers(words)
        is_sequence_start = ~_safe_split_mask(content)[bounds] | (
            np.diff(bounds, append=bounds[-1]) < 2
        )
        is_sequence_start[::_WORDS_PER_SEQUENCE] = True
        sequences = (
            _to_binary_array(content, bounds[is_sequence_start])
            .cast(pa.string())
            .to_pylist()
        )
        batches = (
            sequences[i : i + _SEQUENCES_PER_CALL]
            for i in range(0, len(sequences), _SEQUENCES_PER_CALL)
        )
        encodings = chain.from_iterable(
            self._tokenizer.encode_batch_fast(batch) for batch in batches
        )
        ids = np.fromiter(
            chain.from_iterable(encoding.ids for encoding in encodings), np.int32
        )
        return pa.ListArray.from_arrays(
            np.searchsorted(sizes_to_offsets(self._lengths[ids]), bounds), ids
        )

    def offsets(
        self, texts: pa.Array, ids: np.ndarray, bounds: np.ndarray
    ) -> pa.ListArray:
        """Compute each token's character span from the characters containing its first and last bytes."""
        content, text_bounds = _get_string_buffers(texts)
        char_offsets = sizes_to_offsets(content & 0xC0 != 0x80).astype(np.int32)
        token_bounds = sizes_to_offsets(self._lengths[ids])
        text_starts = np.repeat(char_offsets[text_bounds[:-1]], np.diff(bounds))
        spans = [
            char_offsets[token_bounds[:-1] + 1] - 1 - text_starts,
            char_offsets[token_bounds[1:]] - text_starts,
        ]
        return pa.ListArray.from_arrays(
            bounds, pa.StructArray.from_arrays(spans, ["start", "end"])
        )

    def decode(self, ids: np.ndarray, bounds: np.ndarray) -> pa.Array:
        lookup_ids = np.where((ids >= 0) & (ids < self._unknown), ids, self._unknown)
        content, token_bounds = _get_string_buffers(self._bytes.take(lookup_ids))
        return _to_binary_array(content, token_bounds[bounds])


def _safe_split_mask(content: np.ndarray) -> np.ndarray:
    """Mark spaces known to precede non-whitespace, where the pre-tokenizer regex always starts a new match."""
    space_indices = np.flatnonzero(content[:-1] == ord(" "))
    split_mask = np.zeros(len(content) + 1, bool)
    split_mask[space_indices] = ~_IS_WHITESPACE_LEAD_BYTE[content[space_indices + 1]]
    return split_mask


def _get_string_buffers(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the data buffer and zero-based offsets of an Arrow string array."""
    values = values.cast(pa.binary())
    _, offsets, content = values.buffers()
    bounds = np.frombuffer(offsets, np.int32, len(values) + 1, 4 * values.offset)
    return (
        np.frombuffer(content or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def _to_binary_array(content: np.ndarray, bounds: np.ndarray) -> pa.Array:
    buffers = [None, pa.array(bounds, pa.int32()).buffers()[1], pa.py_buffer(content)]
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1, buffers)
