"""Nearest-neighbour search over books without materialising the all-pairs cosine matrix.

Identical vectors are deduplicated for top-N search, both as seeds and as candidates. There are three search modes:

* Exact top-N. Each task holds one block of seeds with their running lists and streams through a partition of the
  book blocks. The work is quadratic, which is unavoidable when the best scores are low, but memory is bounded,
  blocks are stored once, and tasks emit only their final lists.
* Approximate top-N, in linear time. Candidates come from *champion lists* (the few highest-weighted books per term),
  nearby books in MinHash sort orders (which does not rely on rare terms), and two-hop neighbours.
* Threshold similarity join. With terms ordered from frequent to rare, two books score at most the product of their
  *prefix norms* at their rarest shared term, where a prefix norm is a vector's L2 norm up to and including a term.
  Only terms with a high prefix norm need to be looked up, which excludes the frequent terms.
"""

import math
from collections.abc import Iterator
from dataclasses import replace

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfmark.functions.scores import round_score
from shelfmark.operators.blocks import (
    cross_join_blocks,
    hash_block_id,
    pack_blocks,
    unpack,
)
from shelfmark.operators.joins import group_round_robin, lookup_join
from shelfmark.operators.kernels import cosines
from shelfmark.operators.kernels.best_lists import LIST_SCHEMA, TopNLists, TermIndex
from shelfmark.operators.kernels.rows import SparseRows
from shelfmark.operators.ordering import add_row_numbers, union_by_name, top_per_group
from shelfmark.operators.similarity import top_matches, top_similar
from shelfmark.operators.tfidf import VECTOR_COLUMNS, Vectors, postings
from shelfmark.settings import BLOCK_BYTES
from shelfmark.sources.staging import Staged, checkpoint, stage

# Approximate search parameters, independent of catalog size: champion list size per term, candidates scored in full
# per result entry, number of MinHash sort orders, and rows per run compared within each order.
CHAMPION_LIST_SIZE = 24
CANDIDATES_PER_ENTRY = 2
NUM_SORT_ORDERS = 8
RUN_ROWS = 512

_HASHES_PER_ORDER = 4
_EXPANSION_NEIGHBOURS = 2

# Exact search emits one list per seed and stripe (partition of book blocks). Capping stripes keeps the output linear.
_BLOCKS_PER_STRIPE = 48
_MAX_STRIPES = 8
_SEEDS_PER_BATCH = 4096

# Scoring pairs in tiles writes little but rereads each block once per block. Above this block count, vectors are
# shuffled to their pairs instead, which writes far more but scales linearly.
_MAX_BLOCKS_REREAD = 512

# Two 64-bit hashes of a vector, used together as its deduplication key.
_DIGEST_COLUMNS = ["_hash", "_second_hash"]


class _DeduplicatedVectors:
    """Deduplicated vectors, with each group of identical vectors represented by its lowest ``row_id``."""

    def __init__(self, vectors: Vectors, n: int):
        digests = checkpoint(
            vectors.frame.selectExpr(
                "row_id",
                f"xxhash64(term_ids, weights) AS {_DIGEST_COLUMNS[0]}",
                f"xxhash64(weights, term_ids) AS {_DIGEST_COLUMNS[1]}",
            )
        )
        first_members = top_per_group(
            digests, _DIGEST_COLUMNS, ["row_id"], max(n, 2)
        ).groupBy(*_DIGEST_COLUMNS)
        groups = first_members.agg(
            F.min("row_id").alias("row_id"), F.collect_list("row_id").alias("members")
        )
        self._shared = stage(groups.filter("array_size(members) > 1"))
        self._firsts = self._shared.narrowed(
            lambda df: df.selectExpr(*_DIGEST_COLUMNS, "row_id AS seed_row_id")
        )
        duplicates = lookup_join(digests, self._firsts, _DIGEST_COLUMNS).filter(
            "row_id <> seed_row_id"
        )
        self._later = stage(duplicates.select("row_id", "seed_row_id"))

        duplicate_ids = self._later.narrowed(lambda df: df.select("row_id"))
        distinct = lookup_join(
            vectors.frame.select(*VECTOR_COLUMNS),
            duplicate_ids,
            ["row_id"],
            "left_anti",
        )
        # With few duplicates, recomputing the anti join is cheaper than storing a second copy of the vectors.
        self.representatives = (
            replace(vectors.table, frame=distinct)
            if duplicate_ids.fits_broadcast
            else stage(distinct)
        )

    def as_results(self, matches: DataFrame) -> DataFrame:
        """Expand each matched representative to the first ``n`` members of its group, the most a list can hold."""
        members = self._shared.narrowed(lambda df: df.drop(*_DIGEST_COLUMNS))
        return lookup_join(
            matches, members, ["row_id"], "left", spread_by=["seed_row_id"]
        ).selectExpr(
            "seed_row_id",
            "explode(coalesce(members, array(row_id))) AS row_id",
            "score",
        )

    def as_seeds(self, matches: DataFrame) -> DataFrame:
        """Copy each representative's matches to all of its duplicates."""
        matches = checkpoint(matches)
        duplicate_matches = lookup_join(
            self._later.frame.selectExpr("row_id AS twin", "seed_row_id"),
            lookup_join(matches, self._firsts, ["seed_row_id"], "left_semi"),
            ["seed_row_id"],
            spread_by=["twin"],
        )
        return matches.unionByName(
            duplicate_matches.drop("seed_row_id").withColumnRenamed(
                "twin", "seed_row_id"
            )
        )


def similar_books(vectors: Vectors, n: int = 10) -> DataFrame:
    """Return the exact content-based neighbours of every book, as ranked by ``top_similar``."""
    deduped = _DeduplicatedVectors(vectors, n + 1)
    books = deduped.representatives
    scores = deduped.as_results(_find_exact_matches(books, books, n + 1))
    return deduped.as_seeds(
        top_similar(
            scores, vectors.frame, books.frame.selectExpr("row_id AS seed_row_id"), n
        )
    )


def nearest_books(seeds: Staged, vectors: Vectors, n: int = 5) -> DataFrame:
    """Return the exact top ``n`` books for each seed vector, among those that share a term with it."""
    deduped = _DeduplicatedVectors(vectors, n)
    return top_matches(
        deduped.as_results(_find_exact_matches(seeds, deduped.representatives, n)), n
    )


def approx_similar_books(
    vectors: Vectors,
    n: int = 10,
    champions: int = CHAMPION_LIST_SIZE,
    orders: int = NUM_SORT_ORDERS,
) -> DataFrame:
    """Return the approximate top ``n`` other books for every book, with exact scores, in linear time."""
    deduped = _DeduplicatedVectors(vectors, n + 1)
    books = deduped.representatives

    def merge_top_matches(*scored: DataFrame) -> DataFrame:
        pairs = (
            union_by_name(scored)
            .repartition("seed_row_id")
            .groupBy("seed_row_id", "row_id")
        )
        return checkpoint(
            top_matches(
                pairs.agg(F.max("score").alias("score")).filter("score > 0"), n + 1
            )
        )

    champion_pairs = _find_champion_list_pairs(
        books, CANDIDATES_PER_ENTRY * (n + 1), champions
    )
    matches = merge_top_matches(
        _score_pairs(champion_pairs, books), _find_minhash_matches(books, n + 1, orders)
    )
    matches = merge_top_matches(
        matches.drop("rank"), _score_pairs(_find_two_hop_pairs(matches), books)
    )
    neighbours = deduped.as_seeds(
        top_matches(deduped.as_results(matches), n + 1)
    ).filter("row_id <> seed_row_id")
    return top_matches(neighbours, n).select("seed_row_id", "rank", "row_id", "score")


def similar_pairs(vectors: Vectors, threshold: float = 0.8) -> DataFrame:
    """Return every pair of vectors whose cosine similarity is at least ``threshold``, with ``left_id < right_id``."""
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must be above 0 and at most 1")
    parallelism = vectors.frame.sparkSession.sparkContext.defaultParallelism
    num_blocks = max(_compute_block_count(vectors.table), math.isqrt(2 * parallelism))
    packed = pack_blocks(
        vectors.frame.select(*VECTOR_COLUMNS),
        hash_block_id("row_id", num_blocks),
        num_blocks,
        ["row_id"],
    )

    def search(batches):
        for rows, index, is_diagonal in _iter_indexed_tiles(batches):
            for matches in index.at_least(SparseRows(rows), threshold):
                yield (
                    matches.filter(pc.less(matches["seed_row_id"], matches["row_id"]))
                    if is_diagonal
                    else matches
                )

    tiles = cross_join_blocks(packed.coalesce(parallelism), packed).filter(
        "left_block <= right_block"
    )
    matched_pairs = tiles.mapInArrow(search, cosines.MATCH_SCHEMA).filter(
        round_score("score") >= threshold
    )
    return matched_pairs.selectExpr(
        "least(seed_row_id, row_id) AS left_id",
        "greatest(seed_row_id, row_id) AS right_id",
        "score",
    )


def _compute_block_count(vectors: Staged) -> int:
    """Return the number of blocks needed. A tile holds two blocks, so each gets half of ``BLOCK_BYTES``."""
    return max(
        math.ceil(2 * vectors.bytes / BLOCK_BYTES.of(vectors.frame.sparkSession)), 1
    )


def _find_exact_matches(seeds: Staged, books: Staged, n: int) -> DataFrame:
    """Return each seed's top ``n`` books among those that share a term with it."""
    parallelism = seeds.frame.sparkSession.sparkContext.defaultParallelism
    num_stripes = min(
        math.ceil(_compute_block_count(books) / _BLOCKS_PER_STRIPE), _MAX_STRIPES
    )
    # Tasks have similar durations, so round the seed block count up to fill whole waves of tasks.
    blocks_per_wave = math.ceil(parallelism / num_stripes)
    seed_blocks = _pack_vector_blocks(
        seeds,
        math.ceil(_compute_block_count(seeds) / blocks_per_wave) * blocks_per_wave,
    )
    book_blocks = (
        seed_blocks
        if books is seeds
        else _pack_vector_blocks(books, _compute_block_count(books))
    )

    def search(batches):
        top_lists = {}
        for tiles in batches:
            for _, book_block, seed_block_id, seed_block in zip(*tiles.columns):
                if seed_block_id.as_py() not in top_lists:
                    parts = unpack(seed_block).to_batches(_SEEDS_PER_BATCH)
                    top_lists[seed_block_id.as_py()] = [
                        TopNLists(SparseRows(part), max(n, 1)) for part in parts
                    ]
                _update_top_lists(
                    SparseRows(unpack(book_block)), top_lists[seed_block_id.as_py()]
                )
        yield from (part.result() for parts in top_lists.values() for part in parts)

    results = checkpoint(
        cross_join_blocks(book_blocks.coalesce(num_stripes), seed_blocks).mapInArrow(
            search, LIST_SCHEMA
        )
    )
    matches = results.selectExpr(
        "seed_row_id", "inline(arrays_zip(row_ids, scores)) AS (row_id, score)"
    )
    return matches if num_stripes == 1 else top_matches(matches, n).drop("rank")


def _update_top_lists(books: SparseRows, top_lists: list[TopNLists]) -> None:
    index = TermIndex(books)
    for part in top_lists:
        part.offer(index)


def _pack_vector_blocks(vectors: Staged, num_blocks: int) -> DataFrame:
    return pack_blocks(
        vectors.frame.select(*VECTOR_COLUMNS),
        hash_block_id("row_id", num_blocks),
        num_blocks,
        ["row_id"],
    )


def _iter_indexed_tiles(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.Table, cosines.PrefixNormIndex, bool]]:
    """For each ``cross_join_blocks`` row, yield the left rows, an index of the right rows, and whether block ids match."""
    indexed_block = index = None
    for tiles in batches:
        for left_block, left, right_block, right in zip(*tiles.columns):
            if right_block.as_py() != indexed_block:
                indexed_block = right_block.as_py()
                index = cosines.PrefixNormIndex(SparseRows(unpack(right)))
            yield unpack(left), index, left_block.as_py() == indexed_block


def _find_champion_list_pairs(books: Staged, n: int, champions: int) -> DataFrame:
    """Return the top ``n`` candidates per book, counting each term only for the books on its champion list.

    This is an exact search against vectors pruned to the terms whose champion lists they appear on.
    """
    pruned_vectors = (
        top_per_group(
            postings(books.frame), ["term_id"], [F.desc("weight"), "row_id"], champions
        )
        .withColumn("rivals", F.count("*").over(Window.partitionBy("term_id")))
        .filter("rivals > 1")
        .groupBy("row_id")
        .agg(F.expr("sort_array(collect_list(struct(term_id, weight))) AS entries"))
        .selectExpr(
            "row_id", "entries.term_id AS term_ids", "entries.weight AS weights"
        )
    )
    return _find_exact_matches(books, stage(pruned_vectors), n).drop("score")


def _find_minhash_matches(books: Staged, n: int, num_orders: int) -> DataFrame:
    """Sort the books by weighted MinHash signature and run an exact search within fixed-size runs of each order.

    Each hash samples a term with probability equal to its squared weight, so similar books get similar signatures.
    Run length is independent of how many signatures collide, which makes frequent terms as useful as rare ones.
    """

    def compute_signatures(batches):
        return (
            cosines.weighted_minhash_signatures(
                SparseRows(batch), num_orders, _HASHES_PER_ORDER
            )
            for batch in batches
        )

    signatures = books.frame.filter("array_size(term_ids) > 0").mapInArrow(
        compute_signatures, cosines.SIGNATURE_SCHEMA
    )
    numbered = add_row_numbers(
        checkpoint(signatures), ["order_no", "signature", "row_id"], "place"
    )
    runs = numbered.frame.selectExpr(
        "row_id", f"place div {RUN_ROWS} + order_no AS run"
    )

    def search(run: pa.Table) -> pa.Table:
        rows = SparseRows(run.sort_by("row_id"))
        return cosines.find_top_matches(rows, rows, n)

    run_vectors = runs.join(books.frame, "row_id")
    return group_round_robin(
        run_vectors, "run", numbered.rows // RUN_ROWS + num_orders
    ).applyInArrow(search, cosines.MATCH_SCHEMA)


def _find_two_hop_pairs(matches: DataFrame) -> DataFrame:
    """Pair each book with its nearest neighbours' nearest neighbours, excluding pairs already in ``matches``."""
    nearest = matches.filter(
        f"rank <= {_EXPANSION_NEIGHBOURS + 1} AND row_id <> seed_row_id"
    ).select("seed_row_id", "row_id")
    first_hop = nearest.toDF("seed_row_id", "via")
    second_hop = nearest.toDF("via", "row_id")
    paths = lookup_join(first_hop, second_hop, ["via"], spread_by=["seed_row_id"])
    pairs = paths.filter("row_id <> seed_row_id").select(*nearest.columns).distinct()
    return pairs.join(matches, nearest.columns, "left_anti")


def _score_pairs(pairs: DataFrame, books: Staged) -> DataFrame:
    """Compute the exact cosine similarity of the given pairs of ``books``."""
    num_blocks = _compute_block_count(books)
    if 2 < num_blocks <= _MAX_BLOCKS_REREAD:
        return _score_in_tiles(pairs, books.frame, num_blocks)
    return _score_by_shuffle(pairs, books)


def _score_in_tiles(pairs: DataFrame, books: DataFrame, num_blocks: int) -> DataFrame:
    """Store each vector once with its candidate ids, and score each pair in the tile that joins its two blocks."""
    candidates = pairs.groupBy(F.col("seed_row_id").alias("seed")).agg(
        F.collect_list("row_id")
    )
    books_with_candidates = books.join(
        candidates.toDF("row_id", "partners"), "row_id", "left"
    )
    packed = pack_blocks(
        books_with_candidates,
        hash_block_id("row_id", num_blocks),
        num_blocks,
        ["row_id"],
    )

    def score_tiles(batches):
        for tiles in batches:
            for seeds, targets in zip(
                map(unpack, tiles["left"]), map(unpack, tiles["right"])
            ):
                id_lists = seeds["partners"].combine_chunks()
                pair_ids = {
                    "seed_row_id": seeds["row_id"].take(
                        id_lists.value_parent_indices()
                    ),
                    "row_id": id_lists.flatten(),
                }
                tile_pairs = pa.table(pair_ids).filter(
                    pc.is_in(pair_ids["row_id"], targets["row_id"])
                )
                yield from cosines.score_pairs(
                    tile_pairs, SparseRows(seeds), SparseRows(targets)
                )

    parallelism = books.sparkSession.sparkContext.defaultParallelism
    return cross_join_blocks(packed.coalesce(parallelism), packed).mapInArrow(
        score_tiles, cosines.MATCH_SCHEMA
    )


def _score_by_shuffle(pairs: DataFrame, books: Staged) -> DataFrame:
    """Score pairs partitioned by seed, sending each task one copy of every vector its pairs reference."""
    pairs = stage(pairs)
    spark = books.frame.sparkSession
    referenced_bytes = pairs.rows * books.bytes / max(books.rows, 1)
    # A task is never sent more than the whole catalog, however many pairs it has.
    num_blocks = (
        math.ceil(referenced_bytes / BLOCK_BYTES.of(spark))
        if books.bytes > BLOCK_BYTES.of(spark)
        else 1
    )
    num_blocks = max(num_blocks, spark.sparkContext.defaultParallelism)
    block_pairs = pairs.frame.selectExpr(
        "seed_row_id", "row_id", f"pmod(xxhash64(seed_row_id), {num_blocks}) AS block"
    )
    vector_ids = block_pairs.selectExpr(
        "block", "explode(array(seed_row_id, row_id)) AS row_id"
    ).distinct()

    def score_block(block: pa.Table) -> pa.Table:
        is_pair = block["seed_row_id"].is_valid().to_numpy()
        rows = SparseRows(block.filter(~is_pair).sort_by("row_id"))
        return pa.Table.from_batches(
            cosines.score_pairs(block.filter(is_pair), rows, rows)
        )

    pairs_and_vectors = union_by_name(
        [block_pairs, lookup_join(vector_ids, books, ["row_id"], spread_by=["block"])]
    )
    return group_round_robin(pairs_and_vectors, "block", num_blocks).applyInArrow(
        score_block, cosines.MATCH_SCHEMA
    )
