"""Near-duplicate detection for embeddings, using the edges of a neighbour graph that meet a similarity threshold.

Identical vectors are deduplicated into one point, and ``neighbour_graph`` finds links between points by NN-descent.
Isolated pairs cannot be reached through neighbours, so the largest block's size sets a minimum number of forests.
An audit then compares a sample of points with all others. While its recall is below the target, NN-descent continues
from a new forest. For crowded points, whose links overflow their neighbour list, links are counted exactly by tiled
comparison within their connected component.
"""

import logging
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfmark.functions.columns import quoted
from shelfmark.llm.components import min_value_per_component
from shelfmark.llm.corpus import broadcast_if_small
from shelfmark.llm.neighbour_graph import (
    NeighbourGraph,
    SearchConfig,
    grow_graph,
    estimate_miss_probability,
    normalise_rows,
)
from shelfmark.operators.joins import lookup_join, get_parallelism
from shelfmark.operators.ordering import top_per_group
from shelfmark.settings import MIB
from shelfmark.sources.staging import Staged, checkpoint, stage

TARGET_RECALL = 0.99
AUDIT_POINTS = 2000
MAX_FORESTS = 32
TILE_POINTS = 1024

# The audit sample grows until it has this many points with a single link, or covers this fraction of all points.
_AUDIT_ISOLATED_POINTS = 500
_AUDIT_FRACTION = 1 / 20
_AUDIT_BATCH_BYTES = 32 * MIB


@dataclass(frozen=True)
class EmbeddingDuplicates:
    """Deduplication result. ``rows`` has columns ``vec_id``, ``n_links``, ``component_id`` and ``kept``.

    ``recall`` is the fraction of true links found per audited point. It is averaged separately over single-link,
    multi-link and crowded points, and the lowest average is reported. It is None if no audited point has a link.
    """

    rows: DataFrame
    recall: float | None


def embedding_duplicates(
    embeddings: DataFrame,
    config: SearchConfig = SearchConfig(),
    within: str | None = None,
    target_recall: float = TARGET_RECALL,
    audit_points: int = AUDIT_POINTS,
    max_forests: int = MAX_FORESTS,
    tile_points: int = TILE_POINTS,
) -> EmbeddingDuplicates:
    """Link rows of ``embeddings`` (``vec_id``, ``embedding``) whose cosine similarity is at least ``config.threshold``.

    Returns one row per input row. ``n_links`` is the number of other rows linked directly. ``component_id`` is the
    smallest id in the connected component, and the row with that id is kept. Pairs below the threshold never link.

    If ``within`` is set, only rows with the same value in that column are compared. A row has no links if that column
    or its id is null, or if its vector is null, empty, zero, or has a null or non-finite element. Vectors of
    different dimensions never link. Duplicate rows link with each other and get the same result.
    """
    rows = _with_point_ids(embeddings, within)
    points = stage(
        rows.filter("id IS NOT NULL")
        .groupBy("id", "block", "vector")
        .agg(F.count("*").alias("copies"), F.min("vec_id").alias("first_id"))
    )

    min_forests = _min_forests_for_recall(
        estimate_miss_probability(points, config), target_recall, max_forests
    )
    graph = None
    ground_truth = _audit_sample(points, config, audit_points)
    for forest_index in range(max_forests):
        graph = grow_graph(points, config, graph, forest_index)
        if forest_index + 1 < min_forests:
            continue
        linked = _summarise_linked_points(points, graph, config.threshold, tile_points)
        recall = _estimate_recall(linked, ground_truth, config)
        if recall is None or recall >= target_recall:
            break
    else:
        logging.getLogger(__name__).warning(
            "the audited recall is still %.3f after %d forests", recall, max_forests
        )

    result = lookup_join(
        rows.select("vec_id", "id"), linked, ["id"], "left", spread_by=["vec_id"]
    ).selectExpr(
        "vec_id",
        "coalesce(n_links, 0) AS n_links",
        "coalesce(component_id, vec_id) AS component_id",
        "coalesce(component_id, vec_id) <=> vec_id AS kept",
    )
    return EmbeddingDuplicates(result, recall)


def _with_point_ids(embeddings: DataFrame, within: str | None) -> DataFrame:
    """Add a point ``id``, the hash of the blocking key and vector. It is null for rows that cannot be linked."""
    label = F.col(quoted(within)).cast("string") if within else F.lit("")
    rows = embeddings.select(
        F.col("vec_id").cast("long"),
        F.concat(F.size("embedding"), F.lit(":"), label).alias("block"),
        F.col("embedding").alias("vector"),
    )
    is_finite = (
        "array_max(vector) < double('inf') AND array_min(vector) > double('-inf')"
    )
    is_not_zero = "(array_max(vector) > 0 OR array_min(vector) < 0)"
    is_valid = f"{is_finite} AND {is_not_zero} AND forall(vector, x -> x IS NOT NULL)"
    point_id = f"IF(vec_id IS NOT NULL AND block IS NOT NULL AND {is_valid}, xxhash64(block, vector), NULL)"
    return rows.withColumn("id", F.expr(point_id))


def _summarise_linked_points(
    points: Staged, graph: NeighbourGraph, threshold: float, tile_points: int
) -> Staged:
    """Return ``component_id`` and link counts (``n_points``, ``n_links`` to rows) for linked or duplicated points."""
    links = graph.lists.filter(F.col("cosine") >= threshold)
    edges = links.selectExpr("src AS a", "dst AS b").union(graph.bridges)
    components = stage(
        min_value_per_component(
            edges, points.frame.selectExpr("id AS node", "first_id AS value")
        ).toDF("id", "component_id")
    )

    duplicated = points.frame.filter("copies > 1").selectExpr("id AS dst", "copies")
    uncrowded_links = lookup_join(
        links.filter("NOT is_crowded"), duplicated, ["dst"], "left", spread_by=["src"]
    )
    counts = uncrowded_links.selectExpr(
        "src AS id", "1L AS n_points", "coalesce(copies, 1) AS n_rows"
    )
    crowded = stage(
        links.filter("is_crowded").selectExpr("src AS id", "is_crowded").distinct()
    )
    if crowded.rows:
        counts = counts.union(
            _count_links_in_tiles(points, components, crowded, threshold, tile_points)
        )
    totals = counts.groupBy("id").agg(
        F.sum("n_points").alias("n_points"), F.sum("n_rows").alias("n_rows")
    )
    return stage(
        points.frame.join(broadcast_if_small(components), "id", "left")
        .filter("copies > 1 OR component_id IS NOT NULL")
        .join(totals, "id", "left")
        .selectExpr(
            "id",
            "coalesce(n_points, 0) AS n_points",
            "coalesce(n_rows, 0) + copies - 1 AS n_links",
            "coalesce(component_id, first_id) AS component_id",
        )
    )


def _count_links_in_tiles(
    points: Staged,
    components: Staged,
    crowded: Staged,
    threshold: float,
    tile_points: int,
) -> DataFrame:
    """Count the links of crowded points by tiled comparison with their whole component. Tasks emit only counts.

    The core points of a component are known to link with each other, so a tight cluster takes linear time.
    """
    flagged = components.frame.join(broadcast_if_small(crowded), "id", "left")
    crowded_components = flagged.filter("is_crowded").select("component_id").distinct()
    members = lookup_join(
        flagged, crowded_components, ["component_id"], "left_semi", spread_by=["id"]
    ).join(points.frame, "id")
    members = checkpoint(_with_core_flag(checkpoint(members), threshold))

    core_sizes = (
        members.filter("is_core")
        .groupBy("component_id")
        .agg(F.count("*").alias("n"), F.sum("copies").alias("rows"))
    )
    core_counts = lookup_join(
        members.filter("is_core AND is_crowded"),
        core_sizes,
        ["component_id"],
        spread_by=["id"],
    )

    # Every crowded point queries its component's non-core points. Crowded non-core points also query the core.
    roles = [
        "(is_core AS about_core, false AS asks)",
        "IF(is_crowded, (false AS about_core, true AS asks), NULL)",
        "IF(is_crowded AND NOT is_core, (true AS about_core, true AS asks), NULL)",
    ]
    with_roles = members.selectExpr(
        "*", f"inline(array_compact(array({', '.join(roles)})))"
    )
    group_keys = ["component_id", "about_core"]
    grid_sizes = with_roles.groupBy(*group_keys).agg(
        F.expr(f"ceil(count_if(asks) / {tile_points}) AS asking"),
        F.expr(f"ceil(count_if(NOT asks) / {tile_points}) AS asked"),
    )
    tiled = (
        lookup_join(
            with_roles,
            grid_sizes.filter("asking > 0 AND asked > 0"),
            group_keys,
            spread_by=["id"],
        )
        .withColumn(
            "across",
            F.expr(
                "explode(IF(asks, array(pmod(id, asking)), sequence(0L, asking - 1)))"
            ),
        )
        .withColumn(
            "down",
            F.expr(
                "explode(IF(asks, sequence(0L, asked - 1), array(pmod(id, asked))))"
            ),
        )
        .select(*group_keys, "across", "down", "asks", "id", "copies", "vector")
    )

    def count_links(tile: pa.Table) -> pa.Table:
        queries = tile.filter(tile["asks"])
        candidates = tile.filter(pc.invert(tile["asks"]))
        is_link = _link_matrix(queries, candidates, threshold)
        copies = candidates["copies"].to_numpy()
        return pa.table(
            {
                "id": queries["id"],
                "n_points": is_link.sum(axis=1),
                "n_rows": is_link @ copies,
            }
        )

    tile_keys = [*group_keys, "across", "down"]
    tiles = tiled.repartition(get_parallelism(tiled.sparkSession), *tile_keys).groupBy(
        *tile_keys
    )
    link_counts = tiles.applyInArrow(count_links, "id long, n_points long, n_rows long")
    return link_counts.union(core_counts.selectExpr("id", "n - 1", "rows - copies"))


def _with_core_flag(members: DataFrame, threshold: float) -> DataFrame:
    """Add ``is_core``: whether a point is within half the threshold angle of its component's first point."""
    min_cosine = math.cos(math.acos(threshold) / 2) + 1e-12

    def is_near_anchor(vectors: pa.Array, anchors: pa.Array) -> pa.Array:
        dims = vectors.value_lengths().to_numpy()
        is_near = np.zeros(len(vectors), bool)
        for mask in (dims == dim for dim in np.unique(dims)):
            cosines = (
                normalise_rows(vectors.filter(mask))
                * normalise_rows(anchors.filter(mask))
            ).sum(axis=1)
            is_near[mask] = cosines >= min_cosine
        return pa.array(is_near)

    anchor_points = top_per_group(
        members.filter("first_id = component_id"), ["component_id"], ["id"], 1
    )
    with_anchor = lookup_join(
        members,
        anchor_points.selectExpr("component_id", "vector AS anchor"),
        ["component_id"],
        "inner",
        ["id"],
    )
    return with_anchor.withColumn(
        "is_core", F.arrow_udf(is_near_anchor, "boolean")("vector", "anchor")
    ).drop("anchor")


def _min_forests_for_recall(
    miss_rate: float, target_recall: float, max_forests: int
) -> int:
    """Return the number of forests needed to reach the target recall on isolated pairs, given a per-forest miss rate."""
    for n_forests in range(1, max_forests + 1):
        if 1 - miss_rate**n_forests >= target_recall:
            return n_forests
    logging.getLogger(__name__).warning(
        "%d forests may miss %.3f of the lone pairs",
        max_forests,
        miss_rate**max_forests,
    )
    return max_forests


def _estimate_recall(
    linked: Staged, ground_truth: Staged, config: SearchConfig
) -> float | None:
    """Return the lowest recall across link-count strata, so easily found clusters cannot mask missed pairs."""
    audited = ground_truth.frame.join(
        linked.frame.join(broadcast_if_small(ground_truth), "id", "left_semi"),
        "id",
        "left",
    )
    strata = audited.groupBy(
        F.col("n_true") > 1, F.col("n_true") >= config.max_neighbours
    )
    recalls = strata.agg(
        F.expr("avg(least(coalesce(n_points, 0) / n_true, 1D)) AS recall")
    )
    return recalls.agg(F.min("recall")).first()[0]


def _audit_sample(points: Staged, config: SearchConfig, audit_points: int) -> Staged:
    """Return ``(id, n_true)`` for the linked points of a sample that grows in steps from about ``audit_points``."""
    vectors = points.frame.select("id", "block", "vector")
    sample_bucket = F.pmod(
        F.xxhash64(F.lit(config.seed), "id"), F.lit(max(points.rows, 1))
    )
    max_sample_size = math.ceil(points.rows * _AUDIT_FRACTION)
    max_batch_size = _AUDIT_BATCH_BYTES * points.rows // max(points.bytes, 1)
    ground_truth, start, end = None, 0, audit_points
    while True:
        counts = _true_link_counts(
            vectors,
            vectors.filter(sample_bucket.between(start, end - 1)).toArrow(),
            config.threshold,
        )
        ground_truth = stage(
            counts.union(ground_truth.frame) if ground_truth else counts
        )
        if (
            end >= max_sample_size
            or ground_truth.frame.filter("n_true = 1").count() >= _AUDIT_ISOLATED_POINTS
        ):
            return ground_truth
        start = end
        end = min(end + max(min(end, max_batch_size), 1), max_sample_size)


def _true_link_counts(
    vectors: DataFrame, sample: pa.Table, threshold: float
) -> DataFrame:
    """Return ``(id, n_true)`` for sampled points that have links, by brute-force comparison with all points."""

    def count_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n_true = np.zeros(len(sample), np.int64)
        for batch in batches:
            blocks = pc.unique(batch["block"])
            for block in blocks.filter(pc.is_in(blocks, sample["block"])):
                sample_indices = np.flatnonzero(
                    pc.equal(sample["block"], block).to_numpy()
                )
                candidates = batch.filter(pc.equal(batch["block"], block))
                for indices in np.array_split(
                    sample_indices, math.ceil(len(sample_indices) / TILE_POINTS)
                ):
                    queries = sample.take(indices)
                    for start in range(0, len(candidates), TILE_POINTS):
                        n_true[indices] += _link_matrix(
                            queries, candidates.slice(start, TILE_POINTS), threshold
                        ).sum(axis=1)
        yield pa.record_batch(
            {"id": sample["id"].to_numpy()[n_true > 0], "n_true": n_true[n_true > 0]}
        )

    return (
        vectors.mapInArrow(count_links, "id long, n_true long")
        .groupBy("id")
        .agg(F.sum("n_true").alias("n_true"))
    )


def _link_matrix(
    left: pa.Table, right: pa.Table | pa.RecordBatch, threshold: float
) -> np.ndarray:
    is_distinct = left["id"].to_numpy()[:, None] != right["id"].to_numpy()
    if not is_distinct.size:
        return is_distinct
    return is_distinct & (
        normalise_rows(left["vector"]) @ normalise_rows(right["vector"]).T >= threshold
    )
