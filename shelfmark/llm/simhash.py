"""Near-duplicate detection using SimHash with pigeonring filtering.

Two texts match if their 64-bit fingerprints are within Hamming distance d. The bits are split into a ring of d + 1
segments. By the pigeonring principle (Qin and Xiao, 2018), matching fingerprints have a start segment from which
every chain of consecutive segments stays within its share of the distance: l segments differ in at most
l * d / (d + 1) bits. For d = 3 that is 0, 1, 2 and 3 bits. The search checks these chains from every start segment:

1. The first segment must be equal, so it serves as the partition key.
2. The second differs in at most one bit, so within a task, sorting with a quarter of it masked out groups candidates.
3. Candidates are pruned chain by chain, and only the remaining pairs get the full Hamming distance check.

There are no false negatives. Fingerprints are deduplicated before the search, skewed segments are tiled across
tasks, and each task emits a spanning forest of its matches rather than every pair.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfmark.llm.batches import map_slices, run_bounds
from shelfmark.llm.components import min_value_per_component, spanning_edges
from shelfmark.llm.corpus import (
    broadcast_if_small,
    filter_documents,
    row_key,
    text_bytes,
)
from shelfmark.operators.joins import lookup_join, get_parallelism
from shelfmark.sources.staging import Staged, checkpoint, stage

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
HASH_SEED = 42

# Minimum target block size when splitting the fingerprints that share a segment.
BLOCK_ROWS = 2048

_BITS = 64
_HASHES_PER_BATCH = 65_535
_ROWS_PER_SEARCH = 500_000
_MAX_BRUTE_FORCE_RUN = 256

Pairs = tuple[np.ndarray, np.ndarray]


def fingerprint(text: Column | str, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute a text's SimHash as a long: each bit is the majority vote of its word shingles' XXH64 hashes.

    Only A-Z are lowercased, and words are split on ASCII whitespace. Every occurrence of a shingle counts, and a tie
    gives 0. A text with fewer than ``shingle_words`` words is one shingle. Null or blank text has fingerprint 0.
    """

    def hash_batch(texts: pa.Array) -> pa.Array:
        packed = b"".join(_simhash(text, shingle_words) for text in texts.to_pylist())
        return pa.array(np.frombuffer(packed, np.int64))

    return map_slices(text_bytes(text), lambda: hash_batch, "long")


def near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint``, ``component_id``, ``kept`` and ``row_key`` for each row of ``docs``.

    ``component_id`` is the smallest id in the connected component, and that document is kept. Null ids sort last.
    Null and blank texts match one another. Duplicate rows get the same result.
    """
    hashed = checkpoint(
        docs.select(
            row_key().alias("row_key"), fingerprint("text", shingle_words).alias("node")
        )
    )
    sort_key = F.struct(F.col("row_key.id").isNull().alias("is_unnamed"), "row_key")
    nodes = stage(
        hashed.groupBy("node").agg(
            F.min(sort_key).alias("value"), F.count("*").alias("rows")
        )
    )

    edges = hamming_edges(
        nodes.narrowed(lambda df: df.select("node")), max_distance, block_rows
    )
    components = stage(min_value_per_component(edges, nodes.frame.drop("rows")))
    representatives = (
        nodes.frame.join(broadcast_if_small(components), "node", "left")
        .filter("rows > 1 OR least IS NOT NULL")
        .selectExpr("node", "coalesce(least, value).row_key AS leader")
    )
    return lookup_join(
        hashed, representatives, ["node"], "left", spread_by=["row_key"]
    ).selectExpr(
        "row_key.id AS doc_id",
        "node AS fingerprint",
        "coalesce(leader, row_key).id AS component_id",
        "coalesce(leader, row_key) = row_key AS kept",
        "row_key",
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Deduplicate ``docs``, keeping the row with the smallest id in each ``near_duplicates`` component."""
    return filter_documents(docs, near_duplicates(docs, shingle_words, max_distance))


def hamming_edges(
    nodes: DataFrame | Staged,
    max_distance: int = MAX_DISTANCE,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Return edges ``(a, b)`` between the distinct longs in ``node``.

    They form the same connected components as the set of all pairs within ``max_distance``.
    """
    if not 0 <= max_distance <= 7:
        raise ValueError(
            "max_distance must be 0 to 7; beyond that the segments are too short to search by"
        )
    nodes, ring = stage(nodes), Ring(max_distance)
    segments = (
        F.col("node").bitwiseAND(int(np.uint64(mask).view(np.int64)))
        for mask in ring.segments
    )
    entries = nodes.frame.select(
        "node", F.posexplode(F.array(*segments)).alias("start", "segment")
    )

    # Each pair of blocks in a skewed segment is compared in one tile. An unskewed segment is a single block.
    block_rows = max(block_rows, 2 * nodes.rows >> (_BITS // len(ring.segments)))
    block_counts = entries.groupBy("start", "segment").agg(
        F.ceil(F.count("*") / block_rows).alias("blocks")
    )
    tiles = (
        lookup_join(
            entries,
            block_counts.filter("blocks > 2"),
            ["start", "segment"],
            "left",
            spread_by=["node"],
        )
        .withColumn("block", F.expr("pmod(xxhash64(node), coalesce(blocks, 1))"))
        .withColumn(
            "other",
            F.expr("explode_outer(array_remove(sequence(0L, blocks - 1), block))"),
        )
    )
    n_tasks = get_parallelism(nodes.frame.sparkSession)
    n_searches = max(math.ceil(nodes.rows / _ROWS_PER_SEARCH), n_tasks)
    tile_id = "xxhash64(segment, least(block, other), greatest(block, other))"
    df = tiles.selectExpr(
        "start",
        f"IF(blocks IS NULL, pmod({tile_id}, {n_searches}), {tile_id}) AS search",
        "node",
    )

    def search(group: pa.Table) -> pa.Table:
        a, b = ring.links(
            group["node"].to_numpy().view(np.uint64), group["start"][0].as_py()
        )
        return pa.table({"a": a.view(np.int64), "b": b.view(np.int64)})

    return (
        df.repartition(n_tasks, "start", "search")
        .groupBy("start", "search")
        .applyInArrow(search, "a long, b long")
    )


@dataclass(frozen=True)
class Ring:
    """Fingerprint segmentation and the pigeonring search that runs within a single task."""

    max_distance: int

    @property
    def segments(self) -> list[int]:
        """The bit mask of each segment."""
        bit_positions = np.array_split(np.arange(_BITS), max(self.max_distance + 1, 2))
        return [
            sum(1 << int(position) for position in segment) for segment in bit_positions
        ]

    def viable(self, xors: np.ndarray, start: int) -> np.ndarray:
        """Return indices of the XORs whose chains from ``start``, except the full ring, are all within threshold."""
        segments = self.segments
        indices, chain_mask = np.arange(len(xors)), 0
        for length in range(1, len(segments)):
            chain_mask |= segments[(start + length - 1) % len(segments)]
            threshold = length * self.max_distance // len(segments)
            indices = indices[
                np.bitwise_count(xors[indices] & np.uint64(chain_mask)) <= threshold
            ]
        return indices

    def links(self, hashes: np.ndarray, start: int) -> Pairs:
        """Return a spanning forest of the matches among distinct ``hashes`` with a viable chain from ``start``."""
        first_mask, second_mask = (self.segments * 2)[start : start + 2]
        a = b = hashes[:0]
        for quarter_mask in _split_bit_mask(second_mask, 4):
            for left, right in self._candidates(
                hashes, first_mask | second_mask & ~quarter_mask
            ):
                indices = self.viable(left ^ right, start)
                matches = indices[
                    np.bitwise_count(left[indices] ^ right[indices])
                    <= self.max_distance
                ]
                a = np.concatenate([a, left[matches]])
                b = np.concatenate([b, right[matches]])
                if len(a) > 4 * len(hashes):
                    a, b = spanning_edges(a, b)
        return spanning_edges(a, b)

    def _candidates(self, hashes: np.ndarray, key_mask: int) -> Iterator[Pairs]:
        """Yield pairs that agree on ``key_mask``, including all close ones, in batches of at most ``len(hashes)``."""
        hashes = hashes[np.argsort(hashes & np.uint64(key_mask))]
        bounds = run_bounds(hashes & np.uint64(key_mask))
        sizes = np.diff(bounds)
        run_end = np.repeat(bounds[1:], sizes)
        in_long_run = np.repeat(sizes > _MAX_BRUTE_FORCE_RUN, sizes)

        indices, offset = np.flatnonzero(~in_long_run), 1
        while len(indices := indices[indices + offset < run_end[indices]]):
            yield hashes[indices], hashes[indices + offset]
            offset += 1

        # Subdivide long runs: a close pair must agree on at least one of any d + 1 parts of the remaining bits.
        if in_long_run.any():
            for part_mask in _split_bit_mask(~key_mask, self.max_distance + 1):
                yield from self._candidates(hashes[in_long_run], key_mask | part_mask)


def _split_bit_mask(mask: int, n_parts: int) -> list[int]:
    bits = [1 << position for position in range(_BITS) if mask >> position & 1]
    return [sum(bits[part::n_parts]) for part in range(n_parts)]


def _simhash(text: bytes, shingle_words: int) -> bytes:
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(
            *(
                islice(words, offset, None)
                for offset in range(min(shingle_words, len(words)))
            )
        ),
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), np.uint64
    )
    bit_counts = np.zeros(_BITS, np.int64)
    for start in range(0, len(hashes), _HASHES_PER_BATCH):
        bits = np.unpackbits(hashes[start : start + _HASHES_PER_BATCH].view(np.uint8))
        bit_counts += bits.reshape(-1, _BITS).sum(axis=0, dtype=np.uint16)
    return np.packbits(2 * bit_counts > len(hashes)).tobytes()
