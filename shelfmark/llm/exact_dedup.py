"""Exact deduplication using an extendible hash index on shared storage.

Texts are duplicates if their bytes match after removing ASCII whitespace. Each text is keyed by a short hash.
A directory maps the leading bits of a key to a bucket. An overflowing bucket is split on one more bit, and the
directory doubles when a local depth exceeds the global depth (Fagin, Nievergelt, Pippenger and Strong, 1979).
Each task owns a range of buckets, and therefore of keys. Hash collisions are resolved by chaining: a text is merged
into a chain entry only if their bytes are equal.

A text with a unique key needs no comparison, so its bytes are never shuffled to the owning task. Duplicates are
combined map-side, so the owning task receives a very large group as one row per upstream task.
"""

import hashlib
import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import batched, groupby
from operator import attrgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfmark.llm.batches import map_slices, sizes_to_offsets
from shelfmark.llm.corpus import (
    broadcast_if_small,
    filter_documents,
    lower_hex,
    row_key,
    text_bytes,
)
from shelfmark.operators.joins import lookup_join, get_parallelism
from shelfmark.settings import MIB
from shelfmark.sources.staging import checkpoint, new_staging_path, stage

WHITE_SPACE = b" \t\n\v\f\r"
KEY_BITS = 60
BUCKET_BYTES = 32 * MIB

# The directory is built on the driver and broadcast. This depth caps it at about a million slots.
MAX_DEPTH = 20

_LINK_BYTES = 100
_BUCKETS_PER_TASK = 4
_MERGE_BYTES = 16 * MIB
_LINKS_PER_BATCH = 10_000
_MAX_FILTER_BUCKETS = 2000

_GROUP_SCHEMA = "key long, digest binary, content binary, keep_id long, keep_length long, group_size long"
_LINK_SCHEMA = "bucket long, key long, link long, digest binary, keep_id long, keep_length long, group_size long"


@dataclass(frozen=True)
class HashIndex:
    """An extendible hash index, stored as two plain Parquet tables."""

    spark: SparkSession
    folder: str
    key_bits: int = KEY_BITS

    @property
    def directory(self) -> DataFrame:
        """The directory table: ``slot`` (key prefix), ``bucket`` (its first slot), ``local_depth`` and ``owner``."""
        return self.spark.read.parquet(f"{self.folder}/directory")

    @property
    def buckets(self) -> DataFrame:
        """One row per distinct text, sorted by key: its bucket, key, chain position, SHA-256 and duplicate group."""
        return self.spark.read.schema(_LINK_SCHEMA).parquet(f"{self.folder}/buckets")

    def find(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id`` and ``keep_id`` for rows of a new batch whose text is already indexed, matched by SHA-256.

        Buckets are pruned using the directory, so a small batch reads only a small part of a large index.
        """
        records = _hash_texts(_select_texts(docs), self.key_bits)
        depth = self.directory.count().bit_length() - 1
        slots = records.select(
            F.shiftright("key", KEY_BITS - depth).alias("slot")
        ).distinct()
        target_buckets = (
            self.directory.join(slots, "slot")
            .select("bucket")
            .distinct()
            .take(_MAX_FILTER_BUCKETS + 1)
        )
        entries = self.buckets
        if len(target_buckets) <= _MAX_FILTER_BUCKETS:
            entries = entries.filter(
                F.col("bucket").isin([bucket for (bucket,) in target_buckets])
            )
        matched_entries = entries.join(
            broadcast_if_small(stage(records.select("key", "digest").distinct())),
            ["key", "digest"],
        )
        matched_records = lookup_join(
            records, matched_entries, ["key", "digest"], spread_by=["row_key"]
        )
        return matched_records.selectExpr("row_key.id AS doc_id", "keep_id")


def exact_duplicates(
    docs: DataFrame,
    index_dir: str | None = None,
    bucket_bytes: int = BUCKET_BYTES,
    key_bits: int = KEY_BITS,
) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept``, ``text_sha256`` and ``row_key`` for each input row.

    Each duplicate group keeps the text with the most code points, breaking ties by smallest id, nulls last.
    Null, empty and blank texts form one group. Identical rows are each counted and get the same result.

    The index is written to ``index_dir``, which must be new, or by default under the shared directory. Fewer
    ``key_bits`` lengthen the chains and smaller buckets deepen the directory; neither changes the result.
    """
    if not 0 < key_bits <= KEY_BITS:
        raise ValueError(f"key_bits must be 1 to {KEY_BITS}")
    texts = _select_texts(docs)
    records = _hash_texts(texts, key_bits)
    index = HashIndex(
        docs.sparkSession, index_dir or new_staging_path(docs.sparkSession), key_bits
    )
    _build_index(index, texts, records, bucket_bytes)

    duplicate_groups = index.buckets.filter("group_size > 1").drop("bucket", "link")
    return lookup_join(
        records, duplicate_groups, ["key", "digest"], "left", spread_by=["row_key"]
    ).selectExpr(
        "row_key.id AS doc_id",
        "IF(group_size IS NULL, row_key.id, keep_id) AS keep_id",
        "coalesce(group_size, 1) AS group_size",
        "group_size IS NULL OR (row_key.id <=> keep_id AND length = keep_length) AS kept",
        f"{lower_hex('digest')} AS text_sha256",
        "row_key",
    )


def drop_exact_duplicates(docs: DataFrame, index_dir: str | None = None) -> DataFrame:
    """Return the rows kept by ``exact_duplicates``. Rows with the same id and text are deduplicated to one."""
    return filter_documents(docs, exact_duplicates(docs, index_dir))


def grow_directory(
    prefix_bytes: np.ndarray, capacity: float
) -> tuple[np.ndarray, np.ndarray]:
    """Split buckets until each fits ``capacity`` or covers a single key prefix of ``prefix_bytes``.

    Returns the bucket and local depth for each directory slot. A bucket is identified by its first slot.
    """
    offsets = sizes_to_offsets(prefix_bytes)
    global_depth = 0
    local_depth = np.zeros(1, np.int64)
    while True:
        width = 1 << (global_depth - local_depth)
        bucket = np.arange(1 << global_depth) // width * width
        prefixes_per_slot = len(prefix_bytes) >> global_depth
        load = (
            offsets[(bucket + width) * prefixes_per_slot]
            - offsets[bucket * prefixes_per_slot]
        )
        needs_split = (load > capacity) & (width * prefixes_per_slot > 1)
        if not needs_split.any():
            return bucket, local_depth
        local_depth += needs_split
        if local_depth.max() > global_depth:
            global_depth = global_depth + 1
            local_depth = np.repeat(local_depth, 2)


def _select_texts(docs: DataFrame) -> DataFrame:
    length = F.coalesce(F.length("text"), F.lit(0)).cast("long")
    return docs.select(
        row_key().alias("row_key"), text_bytes().alias("text"), length.alias("length")
    )


def _hash_texts(texts: DataFrame, key_bits: int) -> DataFrame:
    digests = texts.select(
        "row_key",
        "length",
        map_slices(F.col("text"), lambda: _compute_digests, "binary").alias("digest"),
    )
    return checkpoint(digests).withColumn("key", _key(F.col("digest"), key_bits))


def _build_index(
    index: HashIndex, texts: DataFrame, records: DataFrame, bucket_bytes: int
) -> None:
    duplicate_keys = stage(
        records.groupBy("key").agg(F.count("*").alias("rows")).filter("rows > 1")
    )
    with_counts = lookup_join(
        records, duplicate_keys, ["key"], "left", spread_by=["row_key"]
    )
    if not duplicate_keys.fits_broadcast:
        with_counts = checkpoint(with_counts)
    singletons = with_counts.filter("rows IS NULL").selectExpr(
        "key",
        "digest",
        "X'' AS content",
        "row_key.id AS keep_id",
        "length AS keep_length",
        "1L AS group_size",
    )
    candidate_keys = stage(
        with_counts.filter("rows IS NOT NULL").select("row_key", "key").distinct()
    )
    candidates = texts.join(broadcast_if_small(candidate_keys), "row_key").select(
        "key", "text", "row_key.id", "length"
    )

    directory = _build_directory(with_counts, bucket_bytes)
    index.spark.createDataFrame(directory).coalesce(1).write.parquet(
        f"{index.folder}/directory"
    )
    depth = directory.num_rows.bit_length() - 1
    n_partitions = directory["owner"][-1].as_py() + 1
    (
        singletons.unionByName(
            candidates.mapInArrow(_merge_within_partition, _GROUP_SCHEMA)
        )
        .withColumn("slot", F.shiftright("key", KEY_BITS - depth))
        .join(F.broadcast(index.directory), "slot")
        .repartitionById(n_partitions, "owner")
        .sortWithinPartitions("key")
        .select(*singletons.columns, "bucket")
        .mapInArrow(_build_bucket_chains, _LINK_SCHEMA)
        .write.parquet(f"{index.folder}/buckets")
    )


def _build_directory(records: DataFrame, bucket_bytes: int) -> pa.Table:
    """Size the directory by estimated shuffle bytes and assign balanced bucket ranges to partitions."""
    n_tasks = get_parallelism(records.sparkSession)
    shuffle_bytes = F.expr(f"{_LINK_BYTES} + IF(rows IS NULL, 0, length)") * F.least(
        n_tasks / F.col("rows"), F.lit(1.0)
    )
    total_bytes = records.agg(F.sum(shuffle_bytes)).first()[0] or 1.0
    capacity = min(bucket_bytes, total_bytes / (n_tasks * _BUCKETS_PER_TASK))

    prefix_bits = min(math.ceil(math.log2(total_bytes / capacity)) + 3, MAX_DEPTH)
    histogram = (
        records.groupBy(F.shiftright("key", KEY_BITS - prefix_bits))
        .agg(F.ceil(F.sum(shuffle_bytes)))
        .toArrow()
    )
    prefix_bytes = np.zeros(1 << prefix_bits, np.int64)
    prefix_bytes[histogram[0].to_numpy()] = histogram[1].to_numpy()

    bucket, local_depth = grow_directory(prefix_bytes, capacity)
    offsets = sizes_to_offsets(prefix_bytes)[
        bucket * (len(prefix_bytes) // len(bucket))
    ]
    _, owner = np.unique(offsets // (capacity * _BUCKETS_PER_TASK), return_inverse=True)
    slot = np.arange(len(bucket))
    return pa.table(
        {
            "slot": slot,
            "bucket": bucket,
            "local_depth": local_depth,
            "owner": owner.astype(np.int32),
        }
    )


def _compute_digests(texts: pa.Array) -> pa.Array:
    return pa.array(
        [
            hashlib.sha256(text.translate(None, WHITE_SPACE)).digest()
            for text in texts.to_pylist()
        ]
    )


def _key(digest: Column, key_bits: int) -> Column:
    prefix = F.conv(F.substring(F.hex(digest), 1, KEY_BITS // 4), 16, 10).cast("long")
    return prefix.bitwiseAND(-1 << (KEY_BITS - key_bits))


@dataclass(slots=True)
class _Group:
    """A group of confirmed duplicates, tracking the best row to keep so far."""

    key: int
    digest: bytes
    content: bytes
    keep_id: int | None
    keep_length: int
    group_size: int
    bucket: int = 0
    link: int = 0

    def absorb(self, other: "_Group") -> None:
        best = min(
            self,
            other,
            key=lambda group: (
                -group.keep_length,
                group.keep_id is None,
                group.keep_id or 0,
            ),
        )
        self.keep_id, self.keep_length = best.keep_id, best.keep_length
        self.group_size += other.group_size


def _merge_into_chain(chain: list[_Group], group: _Group) -> bool:
    """Merge a group into the chain entry with the same content, or append it. Return True if it was appended."""
    for entry in chain:
        if entry.content == group.content:
            entry.absorb(group)
            return False
    chain.append(group)
    return True


def _merge_within_partition(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    chains: dict[int, list[_Group]] = {}
    buffered_bytes = 0
    for key, text, doc_id, length in _iter_rows(batches):
        content = text.translate(None, WHITE_SPACE)
        group = _Group(
            key, hashlib.sha256(content).digest(), content, doc_id, length, 1
        )
        if _merge_into_chain(chains.setdefault(key, []), group):
            buffered_bytes += _LINK_BYTES + len(content)
        if buffered_bytes > _MERGE_BYTES:
            yield _to_record_batch(
                _GROUP_SCHEMA, [entry for chain in chains.values() for entry in chain]
            )
            chains, buffered_bytes = {}, 0
    yield _to_record_batch(
        _GROUP_SCHEMA, [entry for chain in chains.values() for entry in chain]
    )


def _build_bucket_chains(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Build index entries from a partition sorted by key, holding one chain in memory at a time."""

    def iter_entries() -> Iterator[_Group]:
        for _, groups in groupby(
            (_Group(*row) for row in _iter_rows(batches)), attrgetter("key")
        ):
            chain: list[_Group] = []
            for group in groups:
                _merge_into_chain(chain, group)
            for position, entry in enumerate(sorted(chain, key=attrgetter("digest"))):
                entry.link, entry.content = position, b""
                yield entry

    yield from map(
        partial(_to_record_batch, _LINK_SCHEMA),
        batched(iter_entries(), _LINKS_PER_BATCH),
    )


def _iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns))


def _to_record_batch(schema: str, groups: Iterable[_Group]) -> pa.RecordBatch:
    arrow_types = {"long": pa.int64(), "binary": pa.binary()}
    fields = (field.split() for field in schema.split(","))
    return pa.record_batch(
        {
            name: pa.array(map(attrgetter(name), groups), arrow_types[dtype])
            for name, dtype in fields
        }
    )
