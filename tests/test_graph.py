"""Test the graph algorithms against breadth-first search on a long chain, a hub, cycles and a random graph."""

from collections import defaultdict
from itertools import pairwise
from math import log2
from random import Random

import pytest

from erario.operators import graph
from tests.support import get_sorted_rows


@pytest.fixture(scope="module")
def edges() -> list[tuple[int, int]]:
    rng = Random(0)
    chain = rng.sample(range(70), 70)
    hub = [(node, 100) for node in range(101, 130)]
    cycles = [*pairwise([*range(200, 209), 200]), *pairwise([*range(300, 305), 300])]
    random_edges = [
        (rng.randrange(400, 430), rng.randrange(400, 430)) for _ in range(40)
    ]
    return [
        *pairwise(chain),
        *hub,
        *hub,
        *cycles,
        *random_edges,
        (500, 500),
        (600, 601),
        (601, 600),
    ]


def compute_hop_distances(start: int, edges: list[tuple[int, int]]) -> dict[int, int]:
    adjacency = defaultdict(set)
    for source, target in edges:
        adjacency[source].add(target)
    hops, queue = {start: 0}, [start]
    for node in queue:
        for target in adjacency[node] - hops.keys():
            hops[target] = hops[node] + 1
            queue.append(target)
    return hops


def add_reverse_edges(edges: list[tuple[int, int]]) -> list[tuple[int, int]]:
    return [*edges, *((target, source) for source, target in edges)]


def test_connected_components(spark, edges):
    members = defaultdict(set)
    for node, component_id in graph.connected_components(
        spark.createDataFrame(edges, "src int, dst int")
    ).collect():
        members[component_id].add(node)
    expected = {
        frozenset(compute_hop_distances(source, add_reverse_edges(edges)))
        for source, target in edges
        if source != target
    }
    assert set(map(frozenset, members.values())) == expected


def test_shortest_paths(spark, edges):
    paths_df = graph.shortest_paths(spark.createDataFrame(edges, "src int, dst int"))
    starts = {source for source, _ in edges}
    expected = [
        (start, end, hops)
        for start in starts
        for end, hops in compute_hop_distances(start, edges).items()
        if hops
    ]
    assert get_sorted_rows(paths_df) == sorted(expected)


def test_shortest_paths_to_targets_traverse_non_target_chains_and_cycles(spark, edges):
    targets = [edges[68][1], 100, 203, 401, 417]
    paths_df = graph.shortest_paths(
        spark.createDataFrame(edges, "src int, dst int"),
        spark.createDataFrame([(target,) for target in targets * 2], "dst int"),
    )
    starts = {source for source, _ in edges}
    all_paths = [
        (start, *path)
        for start in starts
        for path in compute_hop_distances(start, edges).items()
    ]
    assert get_sorted_rows(paths_df) == sorted(
        (start, end, hops) for start, end, hops in all_paths if hops and end in targets
    )


def test_nearest_origin_breaks_ties_by_the_smaller_origin(spark, edges):
    origins = [3, 105, 104, 200, 204, 401, 417, 999]
    nearest_df = graph.nearest_origin(
        spark.createDataFrame(
            [(*edge, 2) for edge in edges], "src int, dst int, length int"
        ),
        spark.createDataFrame([(origin,) for origin in origins * 2], "node int"),
    )
    candidates = defaultdict(list)
    for origin in origins:
        for node, hops in compute_hop_distances(
            origin, add_reverse_edges(edges)
        ).items():
            candidates[node].append((2 * hops, origin))
    assert get_sorted_rows(nearest_df) == sorted(
        (node, *min(paths)) for node, paths in candidates.items()
    )


@pytest.fixture
def spooled(monkeypatch) -> list[int]:
    """Record the row count of each intermediate table that a graph search writes."""
    row_counts, original_spool = [], graph.spool

    def spool_and_count(df):
        spooled_df = original_spool(df)
        row_counts.append(spooled_df.count())
        return spooled_df

    monkeypatch.setattr(graph, "spool", spool_and_count)
    return row_counts


def test_hub_node_does_not_cause_join_explosion(spark, spooled):
    children = range(1, 1001)
    parents = range(1001, 2001)
    edges = [*((child, 0) for child in children), *((0, parent) for parent in parents)]
    edges += [(parent, -1) for parent in parents[:500]]
    paths_df = graph.shortest_paths(
        spark.createDataFrame(edges, "src int, dst int"),
        spark.createDataFrame([(-1,)], "dst int"),
    )
    assert paths_df.count() == 1501
    assert sum(spooled) <= len(edges) + 1502


def test_chain_with_leaf_on_every_node_converges_in_logarithmic_steps(
    spark, monkeypatch
):
    steps, original_bypass = [], graph._bypass
    monkeypatch.setattr(graph, "PLAIN_STEPS", 0)
    monkeypatch.setattr(
        graph,
        "_bypass",
        lambda edges_df, step: steps.append(step) or original_bypass(edges_df, step),
    )
    edges = [*pairwise(range(200)), *((node, 1000 + node) for node in range(200))]
    nearest_df = graph.nearest_origin(
        spark.createDataFrame(
            [(*edge, 1) for edge in edges], "src int, dst int, length int"
        ),
        spark.createDataFrame([(0,)], "node int"),
    )
    assert dict(
        get_sorted_rows(nearest_df, "node", "distance")
    ) == compute_hop_distances(0, edges)
    assert len(steps) <= 2 * log2(400)
