"""Aggregate over each node's descendants, counting each once regardless of the number of paths.

A full transitive closure would be quadratic on a chain. Instead, the graph is split into trees at
its junctions: nodes with multiple parents, plus one node on each simple cycle. Within a tree, sums
are additive. Reachability is computed only for junctions, each representing its tree, after the
graph has been simplified to eliminate as many junctions as possible.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticketmill.operators.graph import JUMPS_PER_PASS, find_roots
from ticketmill.operators.joins import salted_join
from ticketmill.operators.shortcuts import drop_transitive_edges
from ticketmill.scratch import materialize, materialize_counting

_EDGE_COLUMNS = ["node", "parent"]
# Traversing up to this many junction edges is cheaper than searching for long transitive paths.
_FORK_COUNT_THRESHOLD = 500


def sum_over_descendants(
    nodes: DataFrame, edges: DataFrame, measures: Sequence[str]
) -> DataFrame:
    """Sum ``measures`` over each node and its distinct descendants.

    ``nodes`` has ``node`` and the non-null measure columns. ``edges`` has distinct ``(node, parent)``
    pairs with no self-loops. Shared descendants and cycles are allowed.

    The cost is near-linear when extra parents are already ancestors at any distance, or lead to paths
    that reconverge. It remains quadratic in the number of junctions for a deep mesh, such as a grid.
    """
    edges, collapsed_chains = _simplify_graph(materialize(edges.select(*_EDGE_COLUMNS)))
    measures = [*measures, "_nodes"]
    totals = _compute_totals(nodes.selectExpr("*", "1L AS _nodes"), edges, measures)
    for collapsed in reversed(collapsed_chains):
        totals = _restore_chain_totals(materialize(totals), collapsed, measures)
    return totals.drop("_nodes")


def _simplify_graph(edges: DataFrame) -> tuple[DataFrame, list[DataFrame]]:
    """Return the reduced edges and the collapsed chains. Only totals on those chains are affected."""
    collapsed_chains = []
    junction_edges, count_before = _get_junction_edges(edges)
    while count_before:
        edges, junction_edges = _drop_implied_edges(edges, junction_edges)
        edges, collapsed = _collapse_parallel_chains(
            edges, junction_edges, collapsed_chains
        )
        collapsed_chains += [] if collapsed is None else [collapsed]
        junction_edges, count_after = _get_junction_edges(edges)
        if count_after > max(_FORK_COUNT_THRESHOLD, 0.9 * count_before):
            edges = drop_transitive_edges(edges)
            junction_edges, count_after = _get_junction_edges(edges)
        elif collapsed is None and count_after <= _FORK_COUNT_THRESHOLD:
            break
        # Another pass is worth its cost only while the junction edge count is dropping quickly.
        count_before = count_after if count_after < 0.9 * count_before else 0
    return edges, collapsed_chains


def _get_junction_edges(edges: DataFrame) -> tuple[DataFrame, int]:
    junctions = edges.groupBy("node").count().filter("count > 1")
    return materialize_counting(edges.join(junctions, "node", "left_semi"))


def _drop_implied_edges(
    edges: DataFrame, junction_edges: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Remove edges implied by a two-hop path from both DataFrames.

    In a cycle, two edges can imply each other. An edge is therefore dropped only once both edges of
    its two-hop path are known to be retained or to be implied themselves.
    """
    two_hop_paths = salted_join(
        junction_edges.toDF("node", "via"), edges.toDF("via", "parent"), ["via"], "node"
    )
    candidates, count = materialize_counting(
        two_hop_paths.join(junction_edges, _EDGE_COLUMNS, "left_semi")
    )
    if not count:
        return edges, junction_edges
    unresolved, count_before = candidates, None
    while count and count != count_before:
        unresolved_edges = unresolved.selectExpr("node AS lower", "parent AS upper")
        confirmed = unresolved.join(
            unresolved_edges, F.expr("node = lower AND via = upper"), "left_anti"
        )
        confirmed = confirmed.join(
            unresolved_edges, F.expr("via = lower AND parent = upper"), "left_anti"
        )
        count_before = count
        unresolved, count = materialize_counting(
            unresolved.join(confirmed, _EDGE_COLUMNS, "left_anti")
        )
    implied = candidates.join(unresolved, _EDGE_COLUMNS, "left_anti")
    edges = materialize(edges.join(implied, _EDGE_COLUMNS, "left_anti"))
    return edges, _get_junction_edges(edges)[0]


def _collapse_parallel_chains(
    edges: DataFrame, junction_edges: DataFrame, collapsed_chains: Sequence[DataFrame]
) -> tuple[DataFrame, DataFrame | None]:
    """Keep one edge where a junction reaches the same ancestor through parallel unbranched chains.

    The second result has ``(node, junction, end)`` for the nodes on the detached chains, the only
    nodes whose totals are affected. It is None if no edge was removed.
    """
    if junction_edges.isEmpty():
        return edges, None
    chains = materialize(_find_chains(edges, junction_edges, collapsed_chains))
    rank_expr = "row_number() OVER (PARTITION BY node, coalesce(end, parent) ORDER BY arm NULLS LAST)"
    redundant, count = materialize_counting(
        salted_join(
            junction_edges,
            chains.toDF("parent", "arm", "end"),
            ["parent"],
            "node",
            "left",
        )
        .selectExpr("*", f"{rank_expr} AS place")
        .filter("place > 1")
    )
    if not count:
        return edges, None
    collapsed = salted_join(
        chains, redundant.selectExpr("arm", "node AS junction"), ["arm"], "node"
    )
    return materialize(edges.join(redundant, _EDGE_COLUMNS, "left_anti")), materialize(
        collapsed.drop("arm")
    )


def _find_chains(
    edges: DataFrame, junction_edges: DataFrame, collapsed_chains: Sequence[DataFrame]
) -> DataFrame:
    """Return ``(node, arm, end)`` for chains of nodes with one parent and one child each.

    ``arm`` identifies a chain by its top node, and ``end`` is that node's parent. Children known to
    have no junction below them (leaves and previously collapsed chains) are not counted.
    """
    single_parent_edges = edges.join(junction_edges, "node", "left_anti")
    leaves = single_parent_edges.join(
        edges.selectExpr("parent AS node").distinct(), "node", "left_anti"
    )
    ignored_nodes = reduce(
        DataFrame.union, (df.select("node") for df in (leaves, *collapsed_chains))
    )
    child_counts = (
        edges.join(ignored_nodes, "node", "left_anti")
        .groupBy(F.expr("parent AS node"))
        .count()
    )
    chain_edges = materialize(
        single_parent_edges.join(child_counts.filter("count = 1"), "node", "left_semi")
    )
    inner_edges = salted_join(
        chain_edges,
        chain_edges.selectExpr("node AS parent"),
        ["parent"],
        "node",
        "left_semi",
    )
    roots = find_roots(materialize(inner_edges))
    members = chain_edges.join(roots, "node", "left").selectExpr(
        "node", "coalesce(root, node) AS arm"
    )
    chains = salted_join(members, chain_edges.toDF("arm", "end"), ["arm"], "node")
    return chains.select("node", "arm", "end")


def _restore_chain_totals(
    totals: DataFrame, fold: DataFrame, measures: Sequence[str]
) -> DataFrame:
    """Add each junction's total back to the nodes of its collapsed chains, listed in ``fold``."""
    junction_totals = totals.selectExpr(
        "node AS junction", f"struct({', '.join(measures)}) AS below"
    )
    end_counts = totals.selectExpr("node AS end", "_nodes AS nodes_at_end")
    contributions = salted_join(
        salted_join(fold, junction_totals, ["junction"], "node"),
        end_counts,
        ["end"],
        "node",
    )
    # Equal node counts at the chain's end and the junction mean the whole chain is on a cycle with them.
    restored_exprs = [
        f"""CASE WHEN below IS NULL THEN {m} WHEN below._nodes = nodes_at_end THEN below.{m}
            ELSE below.{m} + {m} END AS {m}"""
        for m in measures
    ]
    return totals.join(contributions, "node", "left").selectExpr(
        "node", *restored_exprs
    )


def _compute_totals(
    nodes: DataFrame, edges: DataFrame, measures: Sequence[str]
) -> DataFrame:
    only_parent = F.expr("if(count(*) = 1, min(parent), NULL) AS parent")
    single_parent_edges = materialize(
        edges.groupBy("node").agg(only_parent).filter("parent IS NOT NULL")
    )
    members = materialize(
        nodes.join(single_parent_edges, "node", "left")
        .join(find_roots(single_parent_edges), "node", "left")
        .selectExpr("node", "parent", "coalesce(root, node) AS tree", *measures)
    )
    roots = members.filter("node = tree")
    non_roots = members.filter("node <> tree")
    entry_points = _reachable_entries(
        edges.join(roots, "node", "left_semi")
        .selectExpr("node AS junction", "parent AS node")
        .join(members.select("node", "tree"), "node")
    )

    # A contribution is a value propagated to ancestors: a node's own, or a junction's tree total.
    own_contribution = [
        "node",
        "bigint(NULL) AS junction",
        "false AS own_tree",
        *measures,
    ]
    tree_totals = members.groupBy("tree").sum(*measures).toDF("junction", *measures)
    junction_contributions = entry_points.join(tree_totals, "junction").selectExpr(
        "node", "junction", "junction = tree AS own_tree", *measures
    )
    contributions = _propagate_to_ancestors(
        non_roots.selectExpr(*own_contribution).union(junction_contributions),
        non_roots,
        measures,
    )

    # In a cycle, a node is reachable from its own tree, whose total already includes its subtree.
    total_exprs = [
        F.expr(
            f"if(any(own_tree), sum({m}) FILTER (WHERE junction IS NOT NULL), sum({m})) AS {m}"
        )
        for m in measures
    ]
    return (
        contributions.union(roots.selectExpr(*own_contribution))
        .groupBy("node")
        .agg(*total_exprs)
    )


def _reachable_entries(direct: DataFrame) -> DataFrame:
    """Find every ``(junction, node, tree)`` where a junction enters a tree, directly or transitively."""
    key_columns = ["junction", "node", "tree"]
    entry_points, frontier_size = materialize_counting(
        direct.selectExpr(*key_columns, "1L AS steps")
    )
    new_paths, max_steps = entry_points, 1
    while frontier_size:
        # Extend only the longest paths so far, to avoid rediscovering a path from every split point.
        frontier = new_paths.filter(f"steps = {max_steps}")
        frontier = frontier.selectExpr("junction AS source", "tree AS junction")
        extended = (
            salted_join(frontier, entry_points, ["junction"], "source")
            .groupBy(F.expr("source AS junction"), "node", "tree")
            .agg(F.expr(f"min(steps) + {max_steps} AS steps"))
        )
        max_steps *= 2
        unvisited = extended.join(entry_points, key_columns, "left_anti")
        new_paths, frontier_size = materialize_counting(
            unvisited, f"steps = {max_steps}"
        )
        entry_points = entry_points.union(new_paths)
    return entry_points


def _propagate_to_ancestors(
    contributions: DataFrame, forest: DataFrame, measures: Sequence[str]
) -> DataFrame:
    """Propagate each contribution to its node and all of that node's ancestors in the forest."""
    # Sum contributions from within the tree. A junction's is the same on every path, so count it once.
    agg_exprs = [
        F.expr(f"if(junction IS NULL, sum({m}), max({m})) AS {m}") for m in measures
    ]
    for ancestors in _ancestor_levels(forest.select("node", "parent")):
        contributions = (
            contributions.join(ancestors, "node", "left")
            .withColumn("node", F.expr("explode(coalesce(line, array(node)))"))
            .groupBy("node", "junction", "own_tree")
            .agg(*agg_exprs)
        )
    return contributions


def _ancestor_levels(edges: DataFrame) -> list[DataFrame]:
    """Build ``(node, line)`` jump tables for a forest, with strides of 1, 4, 16 and so on.

    ``line`` holds the node and its ancestors one, two and three strides up. Taking one entry from
    each level reaches every ancestor exactly once, as each level is one base-4 digit of the distance.
    """
    levels, remaining = [], True
    while remaining:
        level = edges.selectExpr("node", "array(node) AS line", "parent")
        for _ in range(JUMPS_PER_PASS):
            level = (
                level.selectExpr("*", "coalesce(parent, node) AS via")
                .join(edges.toDF("via", "next"), "via", "left")
                .selectExpr(
                    "node",
                    "if(parent IS NULL, line, concat(line, array(parent))) AS line",
                    "if(parent IS NULL, NULL, next) AS parent",
                )
            )
        level, remaining = materialize_counting(level, "parent IS NOT NULL")
        levels.append(level.select("node", "line"))
        edges = level.filter("parent IS NOT NULL").select("node", "parent")
    return levels
