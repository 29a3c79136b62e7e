"""A k-nearest-neighbour graph, refined by NN-descent (Dong, Charikar and Li, 2011).

A neighbour of a neighbour is likely to be a neighbour, so each iteration compares the forward and reverse neighbours
of a pivot and keeps the top candidates for every vector. Neighbour lists are initialised from random-projection
trees. A list that contains only matches (neighbours at or above the similarity threshold) may be incomplete, so its
capacity doubles. A list still saturated at maximum capacity is flagged ``is_crowded`` and falls back to an exact count.

Points are rows of ``id``, ``block`` and ``vector``. Only points in the same block are compared.
"""

import math
from dataclasses import dataclass, replace
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfmark.llm.batches import map_slices, run_bounds
from shelfmark.llm.components import spanning_edges
from shelfmark.llm.corpus import broadcast_if_small
from shelfmark.operators.joins import lookup_join, get_parallelism
from shelfmark.operators.ordering import add_group_row_numbers, top_per_group
from shelfmark.settings import MIB
from shelfmark.sources.staging import Staged, checkpoint, stage

_EDGE_SCHEMA = "src long, dst long, cosine double, is_bridge boolean"
_CODE_BITS = 62
_BRANCH_BYTES = 32 * MIB
_MEMBERS_PER_PIVOT_SLICE = 20_000


@dataclass(frozen=True)
class SearchConfig:
    """Settings for finding all pairs with a cosine similarity of at least ``threshold``."""

    threshold: float = 0.98
    neighbours: int = 8
    max_neighbours: int = 32
    trees: int = 8
    trunks: int = 2
    leaf_size: int = 512
    branch_leaves: int = 32
    max_rounds: int = 12
    seed: int = 42

    def __post_init__(self):
        if not (
            0 < self.threshold < 1
            and 0 < self.neighbours <= self.max_neighbours <= 1000
        ):
            raise ValueError(
                "the threshold must lie between 0 and 1, and 0 < neighbours <= max_neighbours <= 1000"
            )
        if min(self.trees, self.trunks, self.leaf_size, self.branch_leaves) < 1:
            raise ValueError(
                "trees, trunks, leaf_size and branch_leaves must be at least 1"
            )

    @property
    def horizon(self) -> float:
        """Minimum cosine similarity to retain. Neighbours beyond four times the threshold angle rarely lead to a match."""
        return math.cos(min(4 * math.acos(self.threshold), math.pi))


@dataclass(frozen=True)
class NeighbourGraph:
    """Neighbour ``lists`` as ``(src, dst, cosine, is_crowded, is_fresh)`` rows; fresh entries await a local join.

    ``bridges`` holds pairs ``(a, b)`` known to be connected by matches that may have been truncated from the lists.
    """

    lists: DataFrame
    bridges: DataFrame

    @property
    def has_fresh_entries(self) -> bool:
        return not self.lists.filter("is_fresh").isEmpty()


def grow_graph(
    points: Staged,
    config: SearchConfig,
    initial_graph: NeighbourGraph | None = None,
    forest_index: int = 0,
) -> NeighbourGraph:
    """Merge candidates from a new forest into the graph, then run NN-descent until convergence or ``max_rounds``."""
    graph = _merge_candidates(
        initial_graph, _forest_candidates(points, config, forest_index), config
    )
    for _ in range(config.max_rounds):
        if not graph.has_fresh_entries:
            break
        graph = _merge_candidates(
            graph, _neighbours_of_neighbours(points, graph.lists, config), config
        )
    return graph


def estimate_miss_probability(points: Staged, config: SearchConfig) -> float:
    """Estimate the probability that one forest misses a pair exactly at the threshold in the largest block.

    A random hyperplane separates two vectors with probability angle / pi. For uniformly distributed vectors, each
    hyperplane halves a partition, and splitting into equal-sized ranges costs up to one more hyperplane. A pair is
    compared only if it is separated neither by a trunk nor by at least one of that trunk's trees.
    """
    (max_block_size,) = (
        points.frame.groupBy("block").count().agg(F.max("count")).first()
    )
    p_same_side = 1 - math.acos(config.threshold) / math.pi

    def collision_probability(size: int, partition_size: int) -> float:
        return (
            p_same_side ** (math.log2(size / partition_size) + 1)
            if size > partition_size
            else 1.0
        )

    block_size = max_block_size or 0
    branch_size = _branch_size(points, config)
    num_trunks = min(config.trunks, config.trees)
    p_same_branch = collision_probability(block_size, branch_size)
    p_same_leaf = collision_probability(min(block_size, branch_size), config.leaf_size)
    trees_per_trunk = (
        len(range(trunk, config.trees, num_trunks)) for trunk in range(num_trunks)
    )
    return math.prod(
        1 - p_same_branch * (1 - (1 - p_same_leaf) ** num_trees)
        for num_trees in trees_per_trunk
    )


def normalise_rows(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert non-zero vectors of equal dimension to a float64 matrix with L2-normalised rows."""
    vectors = (
        vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    )
    matrix = vectors.flatten().to_numpy().astype(np.float64).reshape(len(vectors), -1)
    matrix /= np.abs(matrix).max(axis=1, keepdims=True)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _forest_candidates(
    points: Staged, config: SearchConfig, forest_index: int
) -> DataFrame:
    """Generate candidate edges from a random-projection forest.

    Each tree sorts points by random-projection hash and splits them evenly into leaves, which bounds the leaf size
    regardless of skew. Several trees share their upper levels (a *trunk*), which partition a block into branches that
    fit in one task. The lower levels are built within that task, so each vector is shuffled once per trunk.
    """
    num_trunks = min(config.trunks, config.trees)

    def compute_trunk_hashes(vectors: pa.Array) -> pa.Array:
        hashes = _random_projection_hashes(
            vectors, [config.seed, forest_index], num_trunks
        )
        return pa.ListArray.from_arrays(
            np.arange(len(vectors) + 1) * num_trunks, hashes.ravel()
        )

    def find_branch_candidates(branch: pa.Table) -> pa.Table:
        branch, trunk = branch.sort_by("id"), branch["trunk"][0].as_py()
        ids = branch["id"].to_numpy()
        vectors = branch["vector"].combine_chunks()
        seed = [config.seed, forest_index, trunk + 1]
        num_trees = len(range(trunk, config.trees, num_trunks))
        unit_vectors = normalise_rows(vectors)
        rng = np.random.default_rng(seed)
        candidates = []
        for hashes in _random_projection_hashes(vectors, seed, num_trees).T:
            order = np.lexsort((rng.random(len(ids)), hashes))
            leaves = np.array_split(order, math.ceil(len(ids) / config.leaf_size))
            candidates += [
                _find_local_neighbours(ids[leaf], unit_vectors[leaf], config)
                for leaf in leaves
            ]
        return _select_candidate_edges(candidates, config)

    hashes = map_slices(F.col("vector"), lambda: compute_trunk_hashes, "array<long>")
    hashed_df = checkpoint(
        points.frame.select("id", "block", F.posexplode(hashes).alias("trunk", "code"))
    )
    sort_keys = ["code", F.xxhash64("id", "trunk", F.lit(forest_index)), "id"]
    ranked_df = add_group_row_numbers(hashed_df, ["trunk", "block"], sort_keys, "place")
    branches_df = ranked_df.selectExpr(
        "id", "trunk", f"(place - 1) div {_branch_size(points, config)} AS branch"
    )

    group_keys = ["branch", "trunk", "block"]
    members_df = branches_df.join(points.frame.select("id", "block", "vector"), "id")
    return (
        members_df.repartition(get_parallelism(members_df.sparkSession), *group_keys)
        .groupBy(*group_keys)
        .applyInArrow(find_branch_candidates, _EDGE_SCHEMA)
    )


def _branch_size(points: Staged, config: SearchConfig) -> int:
    max_rows = _BRANCH_BYTES * points.rows // max(points.bytes, 1)
    return max(min(config.branch_leaves * config.leaf_size, max_rows), config.leaf_size)


def _random_projection_hashes(
    vectors: pa.Array, seed: list[int], num_hashes: int
) -> np.ndarray:
    """Compute ``num_hashes`` hashes per vector, where each bit is the sign of a random projection."""
    dims = vectors.value_lengths().to_numpy()
    hashes = np.zeros((len(vectors), num_hashes), np.int64)
    for dim in np.unique(dims):
        unit_vectors = normalise_rows(vectors.filter(dims == dim))
        for i, hyperplanes in enumerate(
            np.random.default_rng(seed).normal(size=(num_hashes, dim, _CODE_BITS))
        ):
            hashes[dims == dim, i] = (unit_vectors @ hyperplanes > 0) @ (
                1 << np.arange(_CODE_BITS)
            )
    return hashes


def _neighbours_of_neighbours(
    points: Staged, neighbours_df: DataFrame, config: SearchConfig
) -> DataFrame:
    """Run the NN-descent local join for every pivot that has a fresh entry.

    To limit skew, the reverse neighbours of a hub (a point with high in-degree) are salted into buckets (``party``)
    of about ``max_neighbours`` points, and the hub's forward neighbours are replicated to each bucket.
    Pivots whose neighbourhoods have the same minimum id tend to share neighbours, so they are co-located (``circle``)
    in one task, which receives each vector once. A hub's group of pivots is salted like its reverse neighbours.
    """
    adjacency_df = neighbours_df.selectExpr(
        "stack(2, src, dst, false, dst, src, true) AS (pivot, id, is_reverse)",
        "is_fresh",
    )
    pivots = stage(
        adjacency_df.groupBy("pivot")
        .agg(
            (F.bool_or("is_fresh") & (F.min("id") < F.max("id"))).alias("is_active"),
            F.least("pivot", F.min("id")).alias("least_id"),
            F.greatest(
                F.ceil(F.count_if("is_reverse") / config.max_neighbours), F.lit(1)
            ).alias("parties"),
        )
        .filter("is_active OR parties > 1")
    )
    hubs = pivots.narrowed(
        lambda df: df.filter("parties > 1").selectExpr(
            "pivot AS least_id", "parties AS slices"
        )
    )
    locality_key_expr = (
        "xxhash64(least_id, pmod(xxhash64(pivot), coalesce(slices, 1))) AS circle"
    )
    pivot_groups_df = lookup_join(
        pivots.frame.filter("is_active"),
        hubs,
        ["least_id"],
        "left",
        spread_by=["pivot"],
    )
    active_pivots = replace(
        pivots, frame=pivot_groups_df.selectExpr("pivot", "parties", locality_key_expr)
    )
    salt_expr = "explode(IF(is_reverse, array(pmod(xxhash64(id), parties)), sequence(0L, parties - 1))) AS party"
    salted_df = adjacency_df.join(
        broadcast_if_small(active_pivots), "pivot"
    ).selectExpr("circle", "pivot", salt_expr, "id", "is_fresh")

    def run_local_joins(table: pa.Table) -> pa.Table:
        ids = table["id"].to_numpy()
        vectors = normalise_rows(table["vector"])
        memberships = table["seats"].combine_chunks()
        exploded = pa.Table.from_struct_array(memberships.flatten()).append_column(
            "guest", memberships.value_parent_indices()
        )
        exploded = exploded.sort_by([("pivot", "ascending"), ("party", "ascending")])
        pivot_ids, salts, is_fresh, row_indices = (
            column.to_numpy() for column in exploded.columns
        )
        candidates = [_find_local_neighbours(ids[:0], vectors[:0], config)]
        for start, end in pairwise(
            np.union1d(run_bounds(pivot_ids), run_bounds(salts))
        ):
            if is_fresh[start:end].any():
                member_indices = np.unique(row_indices[start:end])
                candidates.append(
                    _find_local_neighbours(
                        ids[member_indices], vectors[member_indices], config
                    )
                )
        return _select_candidate_edges(candidates, config)

    num_partitions = get_parallelism(neighbours_df.sparkSession)
    num_groups = max(
        math.ceil(pivots.rows * 2 * config.max_neighbours / _MEMBERS_PER_PIVOT_SLICE),
        num_partitions,
    )
    grouped = salted_df.groupBy(
        F.pmod(F.xxhash64("circle", "party"), F.lit(num_groups)).alias("host"), "id"
    )
    memberships_df = grouped.agg(
        F.collect_set(F.struct("pivot", "party", "is_fresh")).alias("seats")
    )
    members_df = memberships_df.join(
        points.frame.selectExpr("id", "vector", "size(vector) AS width"), "id"
    )
    return (
        members_df.repartition(num_partitions, "host", "width")
        .groupBy("host", "width")
        .applyInArrow(run_local_joins, _EDGE_SCHEMA)
    )


def _find_local_neighbours(
    ids: np.ndarray, vectors: np.ndarray, config: SearchConfig
) -> tuple[np.ndarray, ...]:
    """Return the nearest neighbours (``src, dst, cosine``) and bridges (``a, b``) within a bounded set of points."""
    cosines = vectors @ vectors.T
    np.fill_diagonal(cosines, -np.inf)
    min_cosines = np.full(len(ids), config.horizon)
    exceeds_capacity = (cosines >= config.horizon).sum(axis=1) > config.max_neighbours
    bridge_src = bridge_dst = ids[:0]
    if exceeds_capacity.any():
        overflow_cosines = cosines[exceeds_capacity]
        min_cosines[exceeds_capacity] = np.partition(
            overflow_cosines, -config.max_neighbours
        )[:, -config.max_neighbours]
        left, right = np.nonzero(overflow_cosines >= config.threshold)
        bridge_src, bridge_dst = spanning_edges(ids[exceeds_capacity][left], ids[right])
    left, right = np.nonzero(cosines >= min_cosines[:, None])
    return ids[left], ids[right], cosines[left, right], bridge_src, bridge_dst


def _select_candidate_edges(
    candidates: list[tuple[np.ndarray, ...]], config: SearchConfig
) -> pa.Table:
    """Deduplicate a task's candidate edges, keep the top ``max_neighbours`` per point and append the bridges."""
    src, dst, cosine, bridge_src, bridge_dst = map(np.concatenate, zip(*candidates))
    pairs = pa.table({"src": src, "dst": dst, "cosine": cosine})
    pairs = pairs.group_by(["src", "dst"], use_threads=False).aggregate(
        [("cosine", "max")]
    )
    pairs = pairs.rename_columns(["src", "dst", "cosine"]).sort_by(
        [("src", "ascending"), ("cosine", "descending")]
    )
    src = pairs["src"].to_numpy()
    top_pairs = pairs.filter(
        np.arange(len(src)) - np.searchsorted(src, src) < config.max_neighbours
    )
    bridge_src, bridge_dst = spanning_edges(bridge_src, bridge_dst)
    edges = pa.concat_tables(
        [
            top_pairs,
            pa.table(
                {
                    "src": bridge_src,
                    "dst": bridge_dst,
                    "cosine": np.ones(len(bridge_src)),
                }
            ),
        ]
    )
    return edges.append_column(
        "is_bridge", pa.array(np.arange(len(edges)) >= len(top_pairs))
    )


def _merge_candidates(
    graph: NeighbourGraph | None, candidates_df: DataFrame, config: SearchConfig
) -> NeighbourGraph:
    """Merge candidate edges into the graph, keeping the top neighbours of each point.

    A list's capacity doubles until it exceeds the number of matches, up to ``max_neighbours``. Lists with
    ``max_neighbours`` matches are flagged ``is_crowded``.
    """
    candidates_df = checkpoint(candidates_df)
    edges_df = candidates_df.filter("NOT is_bridge").selectExpr(
        "src", "dst", "cosine", "true AS is_new"
    )
    bridges_df = candidates_df.filter("is_bridge").selectExpr("src AS a", "dst AS b")
    if graph:
        edges_df = edges_df.union(
            graph.lists.selectExpr("src", "dst", "cosine", "false")
        )
        bridges_df = bridges_df.union(graph.bridges)

    deduplicated_df = edges_df.groupBy("src", "dst").agg(
        F.max("cosine").alias("cosine"), F.every("is_new").alias("is_new")
    )
    top_edges_df = top_per_group(
        deduplicated_df, ["src"], [F.desc("cosine"), "dst"], config.max_neighbours
    )
    num_matches = F.count_if(F.col("cosine") >= config.threshold).over(
        Window.partitionBy("src")
    )
    doublings_expr = f"greatest(ceil(log2((n_links + 1) / {config.neighbours})), 0)"
    neighbours_df = (
        top_edges_df.withColumn("n_links", num_matches)
        .filter(f"rank <= {config.neighbours} * pow(2, {doublings_expr})")
        .withColumn("is_crowded", F.col("n_links") >= config.max_neighbours)
        .selectExpr(
            "src",
            "dst",
            "cosine",
            "is_crowded",
            "is_new AND NOT is_crowded AS is_fresh",
        )
    )
    return NeighbourGraph(checkpoint(neighbours_df), bridges_df)
