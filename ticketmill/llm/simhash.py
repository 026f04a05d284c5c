"""Cluster near-duplicate documents by their SimHash fingerprints.

Fingerprints are deduplicated and then assigned to overlapping shards by a vantage-point tree. Each
shard extends the tree to find all of its pairs within the Hamming radius, and emits only a spanning
forest of those pairs to be merged into connected components.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from ticketmill.functions.quoting import listed
from ticketmill.llm.ragged import from_binary, concat_ranges, row_indices
from ticketmill.llm.tasks import (
    Columns,
    map_batches,
    map_groups,
    map_partitions,
    get_parallelism,
    select_texts,
)
from ticketmill.llm.vantage_tree import VantageTree, find_pairs_within_radius
from ticketmill.llm.words import split_words
from ticketmill.operators.graph import connected_components
from ticketmill.operators.joins import filter_by_keys, salted_join
from ticketmill.scratch import materialize, materialize_counting, coalesce_for_row_count

SEED = 42

_BITS_OF_BYTE = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
)
_MIN_SAMPLES_PER_SHARD = 16


def compute_fingerprints(documents: DataFrame, shingle_words: int = 3) -> DataFrame:
    """Return ``(doc_id, fingerprint)`` for every row, with the 64-bit SimHash stored as a long.

    A bit is set if it is set in more than half of the XXH64 hashes of the text's word shingles,
    after ASCII lowercasing. A text shorter than ``shingle_words`` forms a single shingle, and a
    text with no words has fingerprint 0.
    """

    def fingerprint_batch(batch):
        return {
            "doc_id": batch["doc_id"],
            "fingerprint": _simhash(batch["text"], shingle_words),
        }

    return map_batches(
        select_texts(documents), fingerprint_batch, "doc_id long, fingerprint long"
    )


def cluster_fingerprints(
    df: DataFrame,
    max_distance: int = 2,
    shard_size: int = 250_000,
    sample_size: int = 200_000,
) -> DataFrame:
    """Add ``component_id``, the connected component's minimum id, to ``(doc_id, fingerprint)``.

    Fingerprints are connected when their Hamming distance is at most ``max_distance``. The tree
    partitions well up to about 5 bits; beyond that the result stays exact but the work is skewed
    toward a few tasks. The tree targets shards of about ``shard_size`` and is fitted on at most
    ``sample_size`` fingerprints; neither affects the result. A row with a null id or fingerprint
    adds no edges and has a null component.
    """
    df, count = materialize_counting(df.select("doc_id", "fingerprint"))
    nodes = df.dropna().groupBy("fingerprint").agg(F.min("doc_id").alias("node"))
    nodes, count = materialize_counting(coalesce_for_row_count(nodes, count))
    tree = _fit_tree(nodes, count, max_distance, shard_size, sample_size)
    broadcast_tree = df.sparkSession.sparkContext.broadcast(tree)

    def route_to_shards(batches):
        for batch in batches:
            indices, shard_ids = broadcast_tree.value.leaves(
                _as_uint64(batch["fingerprint"])
            )
            routed = batch.take(indices)
            yield {
                "shard": shard_ids,
                "fingerprint": routed["fingerprint"],
                "node": routed["node"],
            }

    edges = map_groups(
        map_partitions(
            nodes, route_to_shards, "shard int, fingerprint long, node long"
        ),
        ["shard"],
        lambda shard: _spanning_edges(shard, max_distance),
        "one long, other long",
    )
    labels = nodes.join(connected_components(edges, count), "node", "left").selectExpr(
        "fingerprint", "coalesce(component, node) AS component"
    )
    return salted_join(df, labels, ["fingerprint"], "doc_id", "left").selectExpr(
        "doc_id", "fingerprint", "if(doc_id IS NULL, NULL, component) AS component_id"
    )


def group_near_duplicates(
    documents: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Return ``(doc_id, fingerprint, component_id)`` for every row, including duplicate rows.

    Empty and null texts have fingerprint 0 and are clustered like any other. A row with a null
    ``doc_id`` has a null component. Other columns are ignored.
    """
    return cluster_fingerprints(
        compute_fingerprints(documents, shingle_words), max_distance
    )


def drop_near_duplicates(
    documents: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Keep exactly one row per near-duplicate cluster, choosing the minimum ``doc_id``.

    Rows with a null ``doc_id`` belong to no cluster and are kept.
    """
    clusters = group_near_duplicates(documents, shingle_words, max_distance).filter(
        "doc_id IS NOT NULL"
    )
    duplicate_ids = materialize(
        clusters.groupBy("doc_id", F.expr("doc_id = component_id AS leads"))
        .count()
        .filter("NOT leads OR count > 1")
    )
    repeated_canonical_df = filter_by_keys(
        documents, duplicate_ids.filter("leads").select("doc_id")
    )
    deduplicated_df = repeated_canonical_df.groupBy("doc_id").agg(
        F.expr(
            f"min_by(struct({listed(documents.columns)}), coalesce(text, '')) AS row"
        )
    )
    unaffected_df = filter_by_keys(
        documents, duplicate_ids.select("doc_id"), keep=False
    )
    return unaffected_df.union(deduplicated_df.select("row.*"))


def _as_uint64(column: pa.Array) -> np.ndarray:
    return column.to_numpy().view(np.uint64)


def _simhash(texts: pa.Array, shingle_words: int) -> np.ndarray:
    words, offsets = split_words(pc.ascii_lower(texts))
    content, word_starts = from_binary(pc.binary_join_element_wise(words, " ", ""))
    content, n_words = content.tobytes(), np.diff(offsets)
    widths = n_words.clip(1, shingle_words)
    n_shingles = n_words - widths + 1
    first_words = concat_ranges(offsets[:-1], n_shingles)
    starts = word_starts[first_words].tolist()
    ends = (word_starts[first_words + np.repeat(widths, n_shingles)] - 1).tolist()
    hashes = np.fromiter(
        (xxh64_intdigest(content[start:end], SEED) for start, end in zip(starts, ends)),
        "<u8",
    )
    # Count set bits one byte at a time, using a per-text histogram of that byte's values.
    bin_offsets = row_indices(n_shingles) * 256
    majority_bits = []
    for byte in range(8):
        histogram = np.bincount(
            bin_offsets + hashes.view(np.uint8)[byte::8], minlength=256 * len(texts)
        )
        majority_bits.append(
            2 * (histogram.reshape(-1, 256) @ _BITS_OF_BYTE) > n_shingles[:, None]
        )
    return (
        np.packbits(np.hstack(majority_bits), axis=1, bitorder="little")
        .view("<i8")
        .ravel()
    )


def _fit_tree(
    nodes: DataFrame, num_nodes: int, radius: int, shard_size: int, sample_size: int
) -> VantageTree:
    shard_size = min(shard_size, num_nodes // get_parallelism(nodes) + 1)
    target_samples = min(
        sample_size, 8 * _MIN_SAMPLES_PER_SHARD * (num_nodes // shard_size + 1)
    )
    sample_df = nodes.select("fingerprint").sample(
        min(1.0, target_samples / (num_nodes + 1)), seed=0
    )
    sample = _as_uint64(sample_df.limit(sample_size).toArrow()["fingerprint"])
    leaf_size = max(_MIN_SAMPLES_PER_SHARD, len(sample) * shard_size // (num_nodes + 1))
    return VantageTree.fit(sample, radius, leaf_size)


def _spanning_edges(shard: pa.RecordBatch, radius: int) -> Columns:
    """Use union-find to link each node to the minimum node of its component within this shard."""
    shard = shard.sort_by("node")
    nodes = shard["node"].to_numpy()
    parents = np.arange(shard.num_rows)
    for left, right in find_pairs_within_radius(
        _as_uint64(shard["fingerprint"]), radius
    ):
        while len(left):
            left = _find_roots(parents, left)
            right = _find_roots(parents, right)
            left, right = left[left != right], right[left != right]
            np.minimum.at(parents, np.maximum(left, right), np.minimum(left, right))
    roots = nodes[_find_roots(parents, np.arange(len(nodes)))]
    return {"one": nodes[nodes != roots], "other": roots[nodes != roots]}


def _find_roots(parents: np.ndarray, nodes: np.ndarray) -> np.ndarray:
    """Return the root of each node, applying path halving to ``parents`` in place."""
    while (parents[nodes] != nodes).any():
        parents[nodes] = parents[parents[nodes]]
        nodes = parents[nodes]
    return nodes
