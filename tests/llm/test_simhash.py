"""Test SimHash fingerprints and components against per-bit voting and all-pairs comparison."""

import random
from itertools import combinations

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from tests.comparing import assert_same_rows
from tests.llm.corpus import make_edge_case_rows, read_sample_texts, words_of
from ticketmill.llm.queries import simhash_components
from ticketmill.llm.simhash import (
    drop_near_duplicates,
    cluster_fingerprints,
    group_near_duplicates,
)
from ticketmill.llm.vantage_tree import VantageTree, find_pairs_within_radius


def reference_fingerprint(text):
    words = [word.encode().lower() for word in words_of(text)]
    starts = range(max(1, len(words) - 2) if words else 0)
    hashes = [xxh64_intdigest(b" ".join(words[n : n + 3]), 42) for n in starts]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def reference_pairs(points, radius):
    pairs = combinations(enumerate(points), 2)
    return {
        (i, j)
        for (i, left), (j, right) in pairs
        if (left ^ right).bit_count() <= radius
    }


def reference_components(ids, points):
    labels = list(ids)
    pairs = reference_pairs(points, 2)
    while unmerged_pairs := [(i, j) for i, j in pairs if labels[i] != labels[j]]:
        for i, j in unmerged_pairs:
            labels[i] = labels[j] = min(labels[i], labels[j])
    return labels


def signed(point):
    return point - (point >> 63 << 64)


def generate_skewed_points():
    """Generate chains that flip a few bits per step, plus a dense cluster of a third of all points."""
    rng, points = random.Random(0), []
    for length in [60, 1, 2, 3] + [4] * 180:
        point = rng.getrandbits(64)
        for _ in range(length):
            points.append(point)
            for bit in rng.sample(range(64), 2 if length > 4 else rng.randrange(5)):
                point ^= 1 << bit
    return points + [points[-1] ^ rng.getrandbits(13) for _ in range(400)]


@pytest.mark.parametrize("radius", [0, 2, 4, 20])
def test_vantage_tree_finds_all_pairs_within_radius(radius):
    points = np.array(generate_skewed_points(), np.uint64)
    expected = reference_pairs(points.tolist(), radius)
    batches = find_pairs_within_radius(points, radius, leaf_size=60)
    assert {pair for left, right in batches for pair in zip(left, right)} == expected

    shards = [set() for _ in points]
    for row, leaf in zip(
        *VantageTree.fit(points[::5], radius, leaf_size=40).leaves(points)
    ):
        shards[row].add(leaf)
    assert all(shards[left] & shards[right] for left, right in expected)


def test_connected_components_span_shards(spark):
    points = generate_skewed_points()
    ids = random.Random(1).sample(range(-5000, 5000), len(points))
    fingerprints_df = spark.createDataFrame(
        zip(ids, map(signed, points)), "doc_id long, fingerprint long"
    )
    components_df = cluster_fingerprints(fingerprints_df, shard_size=100).select(
        "doc_id", "component_id"
    )
    assert_same_rows(
        components_df.collect(), zip(ids, reference_components(ids, points))
    )


def test_handles_edge_case_rows_and_empty_input(odd_documents, no_documents):
    rows = [
        (doc_id, reference_fingerprint(text)) for doc_id, text in make_edge_case_rows()
    ]
    labels = [*reference_components(*zip(*rows[:-2])), None, None]
    expected = [
        (doc_id, signed(point), label) for (doc_id, point), label in zip(rows, labels)
    ]
    assert_same_rows(group_near_duplicates(odd_documents).collect(), expected)

    deduplicated_df = drop_near_duplicates(odd_documents)
    assert deduplicated_df.columns == odd_documents.columns
    representative_ids = [(label,) for label in [*set(labels), None]]
    assert_same_rows(deduplicated_df.select("doc_id").collect(), representative_ids)
    assert drop_near_duplicates(no_documents).collect() == []


def test_sample_components_match_brute_force(spark, small_sample):
    texts = read_sample_texts(small_sample)
    points = [reference_fingerprint(text) for text in texts.values()]
    expected = zip(
        texts,
        (f"{point:016x}" for point in points),
        reference_components(texts, points),
    )
    assert_same_rows(simhash_components(spark, small_sample).collect(), expected)
