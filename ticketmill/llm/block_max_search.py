"""Exact top-k inner product search with block-max pruning.

Each dimension maps to two terms, one for positive values and one for negative values. Within a
shard, candidates are grouped into blocks of consecutive ids, and each block stores its maximum
weight per term. Weighted by a query's terms and summed, these maxima give an upper bound on every
score in the block. A query visits blocks in descending order of upper bound, scores each using its
forward index, and stops at the first bound below its k-th best score.

Shards are pruned in the same way. A query first searches the shard with the highest upper bound,
and is then routed only to shards whose bound is at least the k-th score found there. Queries are
streamed through each shard's index, so candidates are never replicated, regardless of query count.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Accumulator
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticketmill.llm.sparse_counts import compress_arrays, decompress_arrays
from ticketmill.llm.tasks import (
    Columns,
    map_partitions,
    get_parallelism,
    stage,
    stream_groups,
)
from ticketmill.scratch import materialize, observe_metrics

_INT64_INFO = np.iinfo(np.int64)
# Limit on the term maxima sent to each task. Adjacent shards share maxima if needed to fit.
_MAX_SHARD_MAXIMA = 2**22
_BOUNDS_PER_BATCH = 2**21


def quantize(embeddings: DataFrame, scale: int = 256) -> DataFrame:
    """Return ``(vec_id, vector)``, quantizing each ``embedding`` component x to floor(scale * x).

    Rows whose embedding is null or contains a null or non-finite component are dropped.
    """
    is_finite = (
        "forall(embedding, x -> coalesce(abs(double(x)) < double('inf'), false))"
    )
    return embeddings.filter(is_finite).selectExpr(
        "vec_id", f"transform(embedding, x -> floor({scale} * double(x))) AS vector"
    )


def top_k(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    block_size: int = 32,
    shard_rows: int = 100_000,
) -> DataFrame:
    """Return ``(query_id, rank, vec_id, score)`` for each query's ``k`` highest inner products.

    Both inputs need a ``vec_id`` and an integer ``vector``; other columns are ignored. Candidates
    with the same id as the query are excluded, and ties are broken by the smaller id. Rows with a
    null id, vector or component are dropped. Rows are deduplicated by id, keeping the greatest
    vector. Shorter vectors are zero-padded, and scores are clamped to the range of a long.
    """
    return ShardedIndex(candidates, block_size, shard_rows).search(queries, k)


class ShardedIndex:
    """Candidates range-partitioned by id into shards, written once and reused across searches.

    The ``visits`` accumulator counts the (query, shard) pairs searched.
    """

    def __init__(
        self, candidates: DataFrame, block_size: int = 32, shard_rows: int = 100_000
    ):
        vectors_df, self._extent = _prepare_vectors(candidates)
        num_shards = max(
            get_parallelism(vectors_df), math.ceil(self._extent["count"] / shard_rows)
        )
        self.visits = vectors_df.sparkSession.sparkContext.accumulator(0)
        self._block_size = block_size
        sorted_df = vectors_df.repartitionByRange(
            num_shards, "vec_id"
        ).sortWithinPartitions("vec_id")
        sharded_df = sorted_df.selectExpr("*", "spark_partition_id() AS shard")
        schema = "shard long, content binary, highest array<long>, lowest array<long>"
        write_fn = partial(_write_shard, self._extent["width"])
        index_df, metrics = observe_metrics(
            map_partitions(sharded_df, write_fn, schema), shard="max(shard)"
        )
        self._rows = stage(index_df)
        self.shards = (metrics.get["shard"] or 0) + 1

    def search(self, queries: DataFrame, k: int) -> DataFrame:
        """Return the ``k`` best candidates for each query, as described in ``top_k``."""
        queries, query_stats = _prepare_vectors(queries)
        width, max_abs = (
            max(query_stats[name], self._extent[name]) for name in ("width", "reach")
        )
        router = self._router(_Numbers.for_products(width, int(max_abs)))
        seed_hits = self._visit(
            queries.selectExpr("*", "bigint(NULL) AS kth"), router, k, True
        )
        thresholds = seed_hits.filter(f"rank = {k}").selectExpr(
            "query_id AS vec_id", "score AS kth"
        )
        remaining_hits = self._visit(
            queries.join(thresholds, "vec_id", "left"), router, k, False
        )
        return _select_top_k(seed_hits.union(remaining_hits), k)

    def _router(self, numbers: "_Numbers") -> "_Router":
        shards_per_zone = math.ceil(2 * numbers.width * self.shards / _MAX_SHARD_MAXIMA)
        terms_df = self._rows.selectExpr(
            f"shard DIV {shards_per_zone} AS zone",
            "posexplode(arrays_zip(highest, lowest))",
        )
        extrema_df = terms_df.groupBy("zone", "pos").agg(
            F.max("col.highest"), F.min("col.lowest")
        )
        zones, dims, *values = (column.to_numpy() for column in extrema_df.toArrow())
        extrema = np.zeros(
            (2, math.ceil(self.shards / shards_per_zone), numbers.width), np.int64
        )
        extrema[:, zones, dims] = values
        maxima = numbers.convert(extrema[0])
        minima = numbers.convert(extrema[1])
        return _Router(
            numbers,
            np.hstack([maxima, -minima]),
            np.arange(self.shards) // shards_per_zone,
        )

    def _visit(
        self, queries: DataFrame, router: "_Router", k: int, seeding: bool
    ) -> DataFrame:
        route_fn = partial(router.route, seeding=seeding)
        routed_df = map_partitions(
            queries, route_fn, "shard long, content binary, queries long"
        )
        combined_df = self._rows.selectExpr("shard", "content", "0L AS queries").union(
            routed_df
        )
        search_fn = partial(
            _search_shard, router.numbers, self._block_size, k, self.visits
        )
        schema = "query_id long, vec_id long, score long"
        return stage(
            _select_top_k(
                stream_groups(
                    combined_df, ["shard"], search_fn, schema, order=["queries"]
                ),
                k,
            )
        )


@dataclass(frozen=True)
class _Numbers:
    """The common vector length and the fastest dtype that represents inner products exactly."""

    width: int
    kind: type

    @classmethod
    def for_products(cls, width: int, reach: int) -> "_Numbers":
        """Choose the dtype for vectors whose components have absolute value at most ``reach``."""
        max_score = width * reach**2
        return cls(
            width,
            (
                np.float32
                if max_score <= 2**24
                else np.float64 if max_score <= 2**53 else object
            ),
        )

    def convert(self, vectors: np.ndarray) -> np.ndarray:
        """Zero-pad integer row vectors to this width and cast them to this dtype."""
        return np.pad(vectors, ((0, 0), (0, self.width - vectors.shape[1]))).astype(
            self.kind
        )


@dataclass(frozen=True)
class _Router:
    """Routes queries to shards. The term maxima ``maxima[zones[shard]]`` bound a shard's scores."""

    numbers: _Numbers
    maxima: np.ndarray
    zones: np.ndarray

    def route(
        self, batches: Iterator[pa.RecordBatch], seeding: bool
    ) -> Iterator[Columns]:
        """Route each query to its highest-bound shard if seeding, else to other unpruned shards."""
        batch_size = _BOUNDS_PER_BATCH // len(self.zones) + 1
        for batch in (
            b.slice(i, batch_size)
            for b in batches
            for i in range(0, len(b), batch_size)
        ):
            ids = batch["vec_id"].to_numpy()
            vectors = _to_matrix(batch["vector"], self.numbers.width)
            thresholds = batch["kth"].fill_null(_INT64_INFO.min).to_numpy()
            bounds = _score_upper_bounds(self.numbers.convert(vectors), self.maxima).T[
                self.zones
            ]
            is_seed = np.arange(len(bounds))[:, None] == bounds.argmax(axis=0)
            for shard, mask in enumerate(
                is_seed if seeding else ~is_seed & (bounds >= thresholds)
            ):
                if mask.any():
                    content = _pack_vectors(vectors[mask], ids[mask], thresholds[mask])
                    yield {
                        "shard": [shard],
                        "content": [content],
                        "queries": [mask.sum()],
                    }


class BlockIndex:
    """A block-max index over vectors sorted by ascending id."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, block_size: int):
        self.blocks_scored = 0
        self._ids = ids
        # Pad the last block with copies of the last vector, which leaves its maxima unchanged.
        self._rows = np.arange(math.ceil(len(ids) / block_size) * block_size)
        self._rows = self._rows.reshape(-1, block_size)
        self._forward = vectors[self._rows.clip(max=len(ids) - 1)]
        self._maxima = np.hstack(
            [self._forward.max(axis=1), -self._forward.min(axis=1)]
        )

    def search(
        self,
        ids: np.ndarray,
        queries: np.ndarray,
        k: int,
        min_scores: np.ndarray | int = _INT64_INFO.min,
    ) -> Columns:
        """Return each query's top ``k`` hits that meet its minimum score, best first."""
        bounds = _score_upper_bounds(queries, self._maxima)
        thresholds = np.full(len(ids), min_scores)
        top_scores = np.full((len(ids), k), _INT64_INFO.min)
        top_ids = np.zeros((len(ids), k), np.int64)
        active = np.arange(len(ids))
        for blocks in np.argsort(-bounds, axis=1).T:
            # A block whose bound equals the k-th score may still contain a tie with a smaller id.
            active = active[bounds[active, blocks[active]] >= thresholds[active]]
            if not len(active):
                break
            new_ids, new_scores = self._score(
                blocks[active], ids[active], queries[active]
            )
            meets_threshold = new_scores.max(axis=1) >= thresholds[active]
            rows = active[meets_threshold]
            all_ids = np.hstack([top_ids[rows], new_ids[meets_threshold]])
            all_scores = np.hstack([top_scores[rows], new_scores[meets_threshold]])
            top_indices = np.lexsort((all_ids, ~all_scores))[:, :k]
            top_ids[rows] = np.take_along_axis(all_ids, top_indices, axis=1)
            top_scores[rows] = np.take_along_axis(all_scores, top_indices, axis=1)
            thresholds[rows] = np.maximum(thresholds[rows], top_scores[rows, -1])
        is_hit = (top_scores > _INT64_INFO.min) & (top_scores >= thresholds[:, None])
        return {
            "query_id": ids[is_hit.nonzero()[0]],
            "vec_id": top_ids[is_hit],
            "score": top_scores[is_hit],
        }

    def _score(
        self, blocks: np.ndarray, ids: np.ndarray, queries: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return ids and scores for one block per query; padding and self-matches get int64 min."""
        self.blocks_scored += len(blocks)
        rows = self._rows[blocks]
        candidate_ids = self._ids[rows.clip(max=len(self._ids) - 1)]
        scores = _to_int64((self._forward[blocks] @ queries[:, :, None])[:, :, 0])
        scores[(rows >= len(self._ids)) | (candidate_ids == ids[:, None])] = (
            _INT64_INFO.min
        )
        return candidate_ids, scores


def _prepare_vectors(rows: DataFrame) -> tuple[DataFrame, dict]:
    """Return valid vectors deduplicated by id, with their count, max length and max magnitude."""
    valid_df = rows.filter("vec_id IS NOT NULL AND forall(vector, x -> x IS NOT NULL)")
    grouped_by_id = valid_df.groupBy(F.expr("bigint(vec_id) AS vec_id"))
    magnitude = "greatest(double(array_max(vector)), -double(array_min(vector)))"
    vectors_df, metrics = observe_metrics(
        grouped_by_id.agg(F.expr("max(cast(vector AS array<long>)) AS vector")),
        count="count(*)",
        width="greatest(max(size(vector)), 1)",
        reach=f"coalesce(max({magnitude}), 0)",
    )
    return materialize(vectors_df), metrics.get


def _select_top_k(hits: DataFrame, k: int) -> DataFrame:
    rank_expr = (
        "row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id) AS rank"
    )
    return hits.selectExpr("query_id", rank_expr, "vec_id", "score").filter(
        f"rank <= {k}"
    )


def _write_shard(width: int, batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    if batches := list(batches):
        rows = pa.concat_batches(batches)
        vectors = _to_matrix(rows["vector"], width)
        yield {
            "shard": rows["shard"][:1],
            "content": [_pack_vectors(vectors, rows["vec_id"].to_numpy())],
            "highest": [vectors.max(axis=0)],
            "lowest": [vectors.min(axis=0)],
        }


def _search_shard(
    numbers: _Numbers,
    block_size: int,
    k: int,
    visits: Accumulator,
    _: int,
    rows: Iterator[dict],
) -> Iterator[Columns]:
    """Index the shard and search each query batch. The shard's row, if it has one, comes first."""
    first_row = next(rows)
    if first_row["queries"]:
        return
    vectors, candidate_ids = _unpack_vectors(first_row["content"])
    index = BlockIndex(candidate_ids, numbers.convert(vectors), block_size)
    for row in rows:
        queries, ids, thresholds = _unpack_vectors(row["content"])
        visits.add(len(ids))
        num_chunks = (
            len(ids) * len(candidate_ids) // (block_size * _BOUNDS_PER_BATCH) + 1
        )
        for chunk in np.array_split(np.arange(len(ids)), num_chunks):
            yield index.search(
                ids[chunk], numbers.convert(queries[chunk]), k, thresholds[chunk]
            )


def _score_upper_bounds(queries: np.ndarray, maxima: np.ndarray) -> np.ndarray:
    return _to_int64(np.hstack([queries.clip(0), (-queries).clip(0)]) @ maxima.T)


def _to_matrix(vectors: pa.Array, width: int) -> np.ndarray:
    matrix = np.zeros((len(vectors), width), np.int64)
    lengths = pc.list_value_length(vectors)
    matrix[np.arange(width) < lengths.to_numpy()[:, None]] = (
        vectors.flatten().to_numpy()
    )
    return matrix


def _pack_vectors(vectors: np.ndarray, *extra_columns: np.ndarray) -> bytes:
    min_value = vectors.min(keepdims=True)
    return compress_arrays(
        min_value.ravel(), (vectors - min_value).ravel(), *extra_columns
    )


def _unpack_vectors(content: bytes) -> list[np.ndarray]:
    min_value, values, *extra_columns = decompress_arrays(content)
    return [(values + min_value).reshape(len(extra_columns[0]), -1), *extra_columns]


def _to_int64(values: np.ndarray) -> np.ndarray:
    if values.dtype == object:
        values = values.clip(-_INT64_INFO.max, _INT64_INFO.max)
    return values.astype(np.int64)
