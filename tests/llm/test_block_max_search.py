"""Test pruned block-max search against brute-force scoring."""

import numpy as np
import pyarrow.parquet as pq
import pytest

from tests.comparing import (
    assert_matches_definition,
    assert_same_rows,
    collect_sorted_rows,
)
from tests.llm.corpus import with_conflicting_columns
from ticketmill.llm import block_max_search
from ticketmill.llm.block_max_search import BlockIndex, ShardedIndex, quantize, top_k
from ticketmill.llm.queries import nearest_embeddings

VECTOR_SCHEMA = "vec_id long, vector array<long>"


def brute_force_top_k(queries, candidates, k):
    for query_id, query in queries:
        scores = [
            (-sum(a * b for a, b in zip(query, vector)), vec_id)
            for vec_id, vector in candidates
            if vec_id != query_id
        ]
        for rank, (score, vec_id) in enumerate(sorted(scores)[:k], 1):
            yield query_id, rank, vec_id, -score


@pytest.mark.parametrize("magnitude", [1, 10**4, 10**9])
def test_results_are_exact_with_ties_and_large_numbers(spark, magnitude):
    vectors = np.random.default_rng(0).integers(-magnitude, magnitude + 1, (700, 5))
    vectors[::3] = vectors[0]
    rows = list(zip(range(-900, 1200, 3), vectors.tolist()))
    candidates, queries = (
        spark.createDataFrame(data, VECTOR_SCHEMA) for data in (rows, rows[::20])
    )
    hits = top_k(queries, candidates, 4, block_size=3, shard_rows=60)
    assert_same_rows(hits.collect(), brute_force_top_k(rows[::20], rows, 4))


def test_search_prunes_low_scoring_blocks():
    rng = np.random.default_rng(1)
    vectors = np.repeat(rng.integers(-50, 51, (100, 16)), 32, axis=0)
    vectors += rng.integers(-2, 3, vectors.shape)
    ids = np.arange(len(vectors))
    index = BlockIndex(ids, vectors, 32)
    hits = index.search(ids[::160], vectors[::160], 5)
    rows = list(enumerate(vectors.tolist()))
    assert hits["vec_id"].tolist() == [
        hit[2] for hit in brute_force_top_k(rows[::160], rows, 5)
    ]
    assert index.blocks_scored <= 0.05 * 20 * 100


@pytest.mark.parametrize("maxima, most_visited", [(2**22, 0.1), (320, 0.9)])
def test_search_prunes_low_scoring_shards(spark, monkeypatch, maxima, most_visited):
    monkeypatch.setattr(block_max_search, "_MAX_SHARD_MAXIMA", maxima)
    rng = np.random.default_rng(2)
    centroids = np.vstack([60 * np.eye(16, dtype=int), -60 * np.eye(16, dtype=int)])
    vectors = np.repeat(centroids, 100, axis=0) + rng.integers(-3, 4, (3200, 16))
    rows = list(enumerate(vectors.tolist()))
    index = ShardedIndex(spark.createDataFrame(rows, VECTOR_SCHEMA), shard_rows=100)
    hits = index.search(spark.createDataFrame(rows[::50], VECTOR_SCHEMA), 5)
    assert_same_rows(hits.collect(), brute_force_top_k(rows[::50], rows, 5))
    assert 64 <= index.visits.value <= most_visited * 64 * index.shards


def test_quantize_drops_invalid_vectors(spark):
    embeddings = [
        [-0.001, 0.5],
        None,
        [None, 1.0],
        [float("nan"), 1.0],
        [float("-inf"), 1.0],
        [],
    ]
    df = spark.createDataFrame(
        list(enumerate(embeddings)), "vec_id long, embedding array<float>"
    )
    assert collect_sorted_rows(quantize(with_conflicting_columns(df))) == [
        (0, [-1, 128]),
        (5, []),
    ]


def test_handles_edge_case_rows_and_empty_input(spark):
    rows = [
        (1, [4, 1]),
        (1, [4, 1]),
        (1, [0, 9]),
        (2, [3]),
        (3, []),
        (4, [2**62] * 5000),
    ]
    rows += [(None, [9, 9]), (5, None), (6, [None, 1])]
    df = with_conflicting_columns(spark.createDataFrame(rows, VECTOR_SCHEMA))
    hits = top_k(df.filter("vec_id = 1"), df, 5)
    assert collect_sorted_rows(hits) == [
        (1, 1, 4, 2**63 - 1),
        (1, 2, 2, 12),
        (1, 3, 3, 0),
    ]
    assert (
        top_k(df, df.limit(0), 5).collect() == top_k(df.limit(0), df, 5).collect() == []
    )


def test_sample_matches_reference_sql(spark, large_sample):
    result = nearest_embeddings(spark, large_sample)
    assert_matches_definition(result, "nearest_embeddings", large_sample)


def test_sample_matches_brute_force(spark, sample):
    embeddings = pq.read_table(f"{sample}/embeddings.parquet").to_pylist()
    rows = [
        (row["vec_id"], [int(256 * x // 1) for x in row["embedding"]])
        for row in embeddings
    ]
    expected = brute_force_top_k([row for row in rows if row[0] % 50 == 0], rows, 5)
    assert_same_rows(nearest_embeddings(spark, sample).collect(), expected)
