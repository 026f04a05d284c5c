"""Graph traversal to arbitrary depth in O(log depth) iterations.

Each iteration is materialized to the shared scratch directory. This truncates the lineage, lets
the job survive executor loss, and leaves plain scans on both sides of each join, which is the plan
shape adaptive query execution needs to split the skewed partition of a high in-degree node.
"""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticketmill.scratch import materialize, materialize_counting, coalesce_for_row_count

# Joins per iteration before materializing. Three joins quadruple the distance covered.
JUMPS_PER_PASS = 3


def find_roots(edges: DataFrame, count: int | None = None) -> DataFrame:
    """Find each node's root by following ``(node, parent)`` edges to an id with no parent.

    Expects one edge per node and returns ``(node, root, depth, looped)``. A path that enters a
    cycle is marked ``looped``; its root is the minimum id in the cycle, and its depth is null.
    ``edges`` is read several times, including once to count it unless ``count`` gives an upper
    bound on its row count.

    Uses pointer jumping: each open path repeatedly appends the path of the node it has reached.
    If both have the same minimum id, that id was visited twice and the whole cycle has been seen.
    """
    paths = edges.selectExpr(
        "node", "parent AS reached", "1L AS depth", "parent AS least", "'open' AS state"
    )
    finished_paths = []
    open_count = count or edges.count() or 1
    while open_count:
        next_paths = reduce(DataFrame.union, finished_paths, paths).selectExpr(
            "node AS via", "struct(reached, depth, least, state) AS next"
        )
        for _ in range(JUMPS_PER_PASS):
            paths = _extend_walks(paths, next_paths)
        paths, open_count = materialize_counting(
            coalesce_for_row_count(paths, open_count), "state = 'open'"
        )
        finished_paths.append(paths.filter("state <> 'open'"))
        paths = paths.filter("state = 'open'")
    return reduce(DataFrame.union, finished_paths).selectExpr(
        "node",
        "reached AS root",
        "if(state = 'looped', NULL, depth) AS depth",
        "state = 'looped' AS looped",
    )


def connected_components(edges: DataFrame, count: int | None = None) -> DataFrame:
    """Compute the connected components of undirected ``(one, other)`` edges.

    Returns ``(node, component)``, where ``component`` is the minimum id in the component. That
    node itself has no row. ``count`` is the approximate number of edges, if known.

    Each iteration attaches every node with a smaller neighbour to its minimum neighbour, contracts
    each resulting tree to its root, and continues with the remaining edges between roots. The
    number of nodes at least halves every two iterations.
    """
    edges, edge_count = _deduplicate_edges(edges, count)
    components = edges.toDF("node", "component").limit(0)
    while edge_count:
        parent_edges = edges.groupBy("one").min("other").toDF("node", "parent")
        roots = find_roots(
            materialize(coalesce_for_row_count(parent_edges, edge_count)), edge_count
        )
        labels = roots.selectExpr("node", "root AS component")
        components = relabel(components, "component", labels).union(labels)
        edges = relabel(relabel(edges, "one", labels), "other", labels)
        edges, edge_count = _deduplicate_edges(edges, edge_count)
    return components


def relabel(df: DataFrame, column: str, components: DataFrame) -> DataFrame:
    """Replace each id in ``column`` with its component id, leaving unmatched ids unchanged."""
    labelled_df = df.join(components.toDF(column, "_label"), column, "left")
    return labelled_df.withColumn(column, F.coalesce("_label", column)).select(
        *df.columns
    )


def _deduplicate_edges(edges: DataFrame, count: int | None) -> tuple[DataFrame, int]:
    """Return the distinct edges, larger id first and without self-loops, and their count."""
    normalized_edges = edges.selectExpr(
        "greatest(one, other) AS one", "least(one, other) AS other"
    )
    distinct_edges = normalized_edges.filter("one > other").distinct()
    return materialize_counting(
        distinct_edges
        if count is None
        else coalesce_for_row_count(distinct_edges, count)
    )


def _extend_walks(paths: DataFrame, next_paths: DataFrame) -> DataFrame:
    # Finished paths use their own id as the join key to avoid skew, and ignore the joined row.
    return (
        paths.selectExpr("*", "if(state = 'open', reached, node) AS via")
        .join(next_paths, "via", "left")
        .selectExpr(
            "node",
            """CASE WHEN state <> 'open' THEN struct(reached, depth, least, state)
                WHEN next IS NULL THEN struct(reached, depth, least, 'rooted' AS state)
                WHEN next.state = 'open' AND next.least = least
                    THEN struct(least AS reached, depth, least, 'looped' AS state)
                ELSE struct(next.reached, depth + next.depth AS depth,
                    least(least, next.least) AS least, next.state) END AS walk""",
        )
        .selectExpr("node", "walk.*")
    )
