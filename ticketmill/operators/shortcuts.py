"""Partial transitive reduction: drop edges to parents that are also reachable by a longer path.

Finding these edges requires visiting nodes in depth order, which a bounded number of joins cannot
do. The graph is therefore split into chunks of nearby nodes, each reduced independently in a task.
"""

from collections import defaultdict

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticketmill.operators.graph import find_roots
from ticketmill.operators.sequences import DEFAULT_CHUNK_ROWS, split_skewed_keys
from ticketmill.scratch import materialize, materialize_counting


def drop_transitive_edges(edges: DataFrame) -> DataFrame:
    """Drop redundant edges from distinct ``(node, parent)`` pairs while preserving reachability.

    An edge is kept if its alternative path leaves the chunk, passes through a cycle, or does not
    follow each node's deepest parent.
    """
    spanning_edges, node_count = materialize_counting(
        edges.groupBy("node").agg(F.expr("max(parent) parent"))
    )
    rooted_edges = edges.join(
        find_roots(spanning_edges, node_count).drop("looped"), "node"
    )
    unsplit_df, split_df = split_skewed_keys(rooted_edges, ["root"], ["depth", "node"])
    chunked_df = unsplit_df.selectExpr(
        "*", f"pmod(xxhash64(root), {node_count // DEFAULT_CHUNK_ROWS + 1}) piece"
    )
    if split_df is not None:
        chunked_df = chunked_df.unionByName(
            split_df.selectExpr(*unsplit_df.columns, "xxhash64(root, _piece) piece")
        )

    # Defined locally so that it is serialized by value and shipped with the tasks.
    def reduce_chunk(chunk: pa.Table) -> pa.Table:
        edge_list = list(zip(chunk["node"].to_pylist(), chunk["parent"].to_pylist()))
        children = defaultdict(list)
        pending_parents = defaultdict(int)
        for node, parent in edge_list:
            children[parent].append(node)
            pending_parents[node] += 1
        # In a breadth-first topological sort, a node's last visited parent is its deepest.
        topo_order = [parent for parent in children if parent not in pending_parents]
        deepest_parent = {}
        for parent in topo_order:
            for node in children.get(parent, ()):
                pending_parents[node] -= 1
                if not pending_parents[node]:
                    topo_order.append(node)
                    deepest_parent[node] = parent
        # Number the deepest-parent forest in preorder so that each subtree is a contiguous range.
        # None is the virtual root.
        subtree_size = dict.fromkeys([None, *topo_order], 1)
        preorder = {}
        next_index = {None: 0}
        for node in reversed(topo_order):
            subtree_size[deepest_parent.get(node)] += subtree_size[node]
        for node in topo_order:
            preorder[node] = next_index[deepest_parent.get(node)]
            next_index[deepest_parent.get(node)] += subtree_size[node]
            next_index[node] = preorder[node] + 1
        keep_mask = [
            deepest_parent.get(node, parent) == parent
            or not 0 < preorder[node] - preorder[parent] < subtree_size[parent]
            for node, parent in edge_list
        ]
        return chunk.select(["node", "parent"]).filter(keep_mask)

    schema = edges.select("node", "parent").schema.toNullable()
    return materialize(chunked_df.groupBy("piece").applyInArrow(reduce_chunk, schema))
