import random

import pytest

from shelfmark.llm.components import min_value_per_component
from shelfmark.sources.tables import create_literal_table


def reference_components(nodes, edges) -> dict:
    parent = {node: node for node in nodes}

    def find_root(node):
        while parent[node] != node:
            parent[node] = node = parent[parent[node]]
        return node

    for a, b in edges:
        low, high = sorted((find_root(a), find_root(b)))
        parent[high] = low
    return {node: find_root(node) for node in parent}


@pytest.mark.parametrize("links_per_task", [400, 1_000_000])
def test_components_match_union_find_on_chain_star_and_random_graphs(
    spark, links_per_task
):
    rng = random.Random(3)
    edges = [(n, n + 1) for n in range(500)] + [(1000, n) for n in range(1001, 1800)]
    shuffled = rng.sample(range(-900, -100), 800)
    edges += [
        *zip(shuffled, shuffled[1:]),
        *(rng.sample(range(2000, 2900), 2) for _ in range(400)),
    ]
    nodes = {node for edge in edges for node in edge}
    values_df = create_literal_table(
        spark, ((node, node) for node in [*nodes, 9999]), "node long, value long"
    )
    rows = min_value_per_component(
        create_literal_table(spark, edges * 2, "a long, b long"),
        values_df,
        links_per_task,
    ).collect()
    assert len(rows) == len(nodes) and dict(rows) == reference_components(nodes, edges)
