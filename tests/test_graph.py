"""Tests that compare the graph operators with pure-Python reference traversals."""

import random
from collections import defaultdict
from itertools import pairwise

import pytest

from tests.comparing import assert_same_rows
from ticketmill.operators import descendants, graph
from ticketmill.operators.descendants import sum_over_descendants
from ticketmill.operators.sequences import CHUNK_ROWS_SETTING
from ticketmill.operators.shortcuts import drop_transitive_edges
from ticketmill.scratch import materialize


def generate_graph(extra_links):
    """Generate a long chain, cycles with tails, a hub and random edges, using random node IDs."""
    rng = random.Random(3)
    parents = dict(pairwise(range(150)))
    parents |= dict(pairwise(range(200, 240))) | {239: 224}
    parents |= {250: 251, 251: 250, 252: 252, 253: 252}
    parents |= dict.fromkeys(range(300, 400), 75)
    parents |= {node: rng.randrange(400, 520) for node in range(400, 500)}
    extra_edges = {(rng.randrange(520), rng.randrange(520)) for _ in range(extra_links)}
    ids = rng.sample(range(-1000, 1000), 520)
    return ids, [
        (ids[node], ids[parent]) for node, parent in parents.items() | extra_edges
    ]


def find_reachable_nodes(edges, start):
    adjacency = defaultdict(list)
    for node, neighbour in edges:
        adjacency[node].append(neighbour)
    visited, stack = {start}, [start]
    while stack:
        unvisited = set(adjacency[stack.pop()]) - visited
        visited |= unvisited
        stack += unvisited
    return visited


def test_find_roots(spark):
    _, edges = generate_graph(extra_links=0)
    parents, expected = dict(edges), []
    for node in parents:
        path = [node]
        while path[-1] in parents and path[-1] not in path[:-1]:
            path.append(parents[path[-1]])
        if path[-1] in parents:
            expected.append((node, min(path[path.index(path[-1]) :]), None, True))
        else:
            expected.append((node, path[-1], len(path) - 1, False))
    edges_df = materialize(spark.createDataFrame(edges, "node bigint, parent bigint"))
    assert_same_rows(graph.find_roots(edges_df).collect(), expected)


def test_connected_components(spark):
    ids, edges = generate_graph(extra_links=5)
    undirected_edges = edges + [(dst, src) for src, dst in edges]
    labels = [(node, min(find_reachable_nodes(undirected_edges, node))) for node in ids]
    result_df = graph.connected_components(
        spark.createDataFrame(edges, "one bigint, other bigint")
    )
    assert_same_rows(
        result_df.collect(), [(node, label) for node, label in labels if node != label]
    )


def test_descendants_are_counted_once_with_diamonds_and_cycles(spark):
    ids, edges = generate_graph(extra_links=60)
    edges = [(node, parent) for node, parent in edges if node != parent]
    reversed_edges = [(parent, node) for node, parent in edges]
    nodes_df = spark.createDataFrame(
        [(node, node**2) for node in ids], "node bigint, amount bigint"
    )
    result_df = sum_over_descendants(
        nodes_df, spark.createDataFrame(edges, "node bigint, parent bigint"), ["amount"]
    )
    expected = [
        (
            node,
            sum(
                descendant**2
                for descendant in find_reachable_nodes(reversed_edges, node)
            ),
        )
        for node in ids
    ]
    assert_same_rows(result_df.collect(), expected)


def test_graph_simplification_preserves_totals(spark):
    def build_series_parallel(start, end, depth):
        """Build series-parallel paths from start to end, with transitive edges and extra leaves."""
        if not depth:
            return [(start, end)]
        middle, leaf = next(unused_ids), next(unused_ids)
        series_edges = (
            build_series_parallel(start, middle, depth - 1)
            + build_series_parallel(middle, end, depth - 1)
            + [(leaf, middle)]
        )
        return series_edges + build_series_parallel(start, end, depth - 1)

    unused_ids = iter(range(100, 1000))
    edges = (
        build_series_parallel(0, 1, 3)
        + build_series_parallel(2, 3, 2)
        + [(3, 2), (4, 0), (4, 2)]
    )
    edges += [(10 + n, 10 + (n + step) % 9) for n in range(9) for step in (1, 2, 3)]
    edges += [(30, 31), (30, 32), (31, 32), (32, 31)]
    ids = {node for edge in edges for node in edge}
    reversed_edges = [edge[::-1] for edge in edges]
    nodes_df = spark.createDataFrame(
        [(node, node**2) for node in ids], "node bigint, amount bigint"
    )
    result_df = sum_over_descendants(
        nodes_df, spark.createDataFrame(edges, "node bigint, parent bigint"), ["amount"]
    )
    expected = [
        (
            node,
            sum(
                descendant**2
                for descendant in find_reachable_nodes(reversed_edges, node)
            ),
        )
        for node in ids
    ]
    assert_same_rows(result_df.collect(), expected)


@pytest.mark.parametrize("piece_rows, most_links", [(10_000, 299), (150, 450)])
def test_drops_transitive_edges_and_preserves_reachability_with_random_ids(
    spark, piece_rows, most_links
):
    ids = random.Random(1).sample(range(2000, 9000), 300)
    chain_edges = [(ids[n], ids[n - step]) for step in (1, 7) for n in range(step, 300)]
    edges = chain_edges + [
        edge for edge in generate_graph(extra_links=200)[1] if edge[0] != edge[1]
    ]
    spark.conf.set(CHUNK_ROWS_SETTING, piece_rows)
    try:
        reduced_edges = drop_transitive_edges(
            spark.createDataFrame(edges, "node bigint, parent bigint")
        ).collect()
    finally:
        spark.conf.unset(CHUNK_ROWS_SETTING)
    assert sum(node >= 2000 for node, _ in reduced_edges) <= most_links
    assert all(
        find_reachable_nodes(reduced_edges, node) == find_reachable_nodes(edges, node)
        for node in dict(edges)
    )


@pytest.mark.parametrize(
    "parents, total, too_many",
    [
        ("array(id - 1, id - 2)", "100000 - node", 10),
        *((f"array(id - 1, id - {step})", "100000 - node", 501) for step in (3, 7, 50)),
        (
            "if(id % 3 = 0, array(id - 1, id - 2), array(id - id % 3))",
            "100000 - node - int(node % 3 = 1)",
            10,
        ),
    ],
    ids=[
        "two predecessors",
        "skips of 3",
        "skips of 7",
        "skips of 50",
        "chain of diamonds",
    ],
)
def test_long_multi_parent_chain_avoids_large_transitive_closure(
    spark, monkeypatch, parents, total, too_many
):
    def size_checked_closure(direct_edges_df):
        assert direct_edges_df.count() < too_many
        return original_closure(direct_edges_df)

    original_closure = descendants._reachable_entries
    monkeypatch.setattr(descendants, "_reachable_entries", size_checked_closure)
    tickets_df = spark.range(100_000)
    edges_df = tickets_df.selectExpr(
        "id AS node", f"explode({parents}) AS parent"
    ).filter("parent >= 0")
    result_df = sum_over_descendants(
        tickets_df.selectExpr("id AS node", "1L AS amount"), edges_df, ["amount"]
    )
    assert (
        result_df.selectExpr("count(*)", f"count_if(amount = {total})").first()
        == (100_000,) * 2
    )
