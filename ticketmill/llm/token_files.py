"""Parallel reader and writer for entropy-coded token files.

A token directory contains two Parquet tables. ``frequencies`` is the frequency table, computed over
all tokens. Each row of ``blocks`` is an independently encoded sequence of whole documents: their
ids and lengths, the corpus offset of the first token, the rANS stream and its checkpoints.
``frequencies`` is written last, so a directory without it is incomplete.
"""

import posixpath
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketmill.llm.ragged import (
    TOKEN_ID_DTYPE,
    chunk_bounds,
    from_binary,
    lengths_to_offsets,
    to_binary,
)
from ticketmill.llm.rans import PRECISION_BITS, RansCoder, scale_frequencies
from ticketmill.llm.tasks import (
    LARGE_ROW_OPTIONS,
    Columns,
    iter_rows,
    map_partitions,
    stage,
    select_texts,
)
from ticketmill.llm.tokenization import tokenize

_BLOCK_INDEX_SCHEMA = "start long, doc_ids array<long>, lengths array<int>"
_RAW_BLOCK_SCHEMA = (
    f"{_BLOCK_INDEX_SCHEMA}, ids binary, tokens array<int>, counts array<long>"
)
_ENCODED_BLOCK_SCHEMA = (
    f"first_doc_id long, last_doc_id long, {_BLOCK_INDEX_SCHEMA}, stream binary,"
    " checkpoints array<struct<position: int, states: binary, crc32: long>>"
)


def write_token_files(
    documents_df: DataFrame,
    path: str,
    tokenizer_path: str,
    end_id: int | None = None,
    block_tokens: int = 1_000_000,
) -> None:
    """Tokenize documents and write the token ids to a new directory, in ascending ``doc_id`` order.

    An empty or null text yields only ``end_id``. Every row is written: null ``doc_id`` values sort
    first, and ties are broken by a hash of the text. Other columns are ignored. A block ends with
    the document that takes it past ``block_tokens``.
    """
    spark = documents_df.sparkSession
    # Sort before tokenizing, because range partitioning evaluates its input twice.
    sorted_df = (
        select_texts(documents_df)
        .repartitionByRange("doc_id", F.xxhash64("text"))
        .sortWithinPartitions("doc_id", F.xxhash64("text"))
    )
    tokenized_df = tokenize(sorted_df, tokenizer_path, end_id)
    blocks_df = map_partitions(
        tokenized_df,
        lambda batches: _build_blocks(batches, block_tokens),
        _RAW_BLOCK_SCHEMA,
    )
    blocks_df = stage(blocks_df.withColumn("shard", F.spark_partition_id()))
    frequencies = scale_frequencies(_count_tokens(blocks_df))
    # The broadcast is small: one frequency per token id and one offset per partition.
    metadata_bc = spark.sparkContext.broadcast(
        (frequencies, _compute_shard_offsets(blocks_df))
    )
    encoded_df = map_partitions(
        blocks_df.drop("tokens", "counts"),
        lambda batches: _encode_blocks(batches, *metadata_bc.value),
        _ENCODED_BLOCK_SCHEMA,
    )
    options = {**LARGE_ROW_OPTIONS, "compression": "none"}
    encoded_df.write.options(**options).parquet(posixpath.join(path, "blocks"))
    (tokens,) = frequencies.nonzero()
    frequencies_df = spark.createDataFrame(
        pa.table({"token": tokens, "frequency": frequencies[tokens]})
    )
    frequencies_df.coalesce(1).write.parquet(posixpath.join(path, "frequencies"))


def read_token_files(
    spark: SparkSession, path: str, between: tuple[int, int] | None = None
) -> DataFrame:
    """Return ``(doc_id, start, n_tokens, ids)`` per document; ``start`` is its global token offset.

    ``between`` restricts the read to an inclusive ``doc_id`` range, and only the segments that
    contain those documents are decoded. A segment checksum mismatch fails the job.
    """
    frequency_table = spark.read.parquet(posixpath.join(path, "frequencies")).toArrow()
    frequencies_bc = spark.sparkContext.broadcast(
        _to_dense_array(frequency_table["token"], frequency_table["frequency"])
    )
    blocks_df = spark.read.schema(_ENCODED_BLOCK_SCHEMA).parquet(
        posixpath.join(path, "blocks")
    )
    if between:
        min_doc_id, max_doc_id = between
        within_upper_bound = F.col("first_doc_id").isNull() | (
            F.col("first_doc_id") <= max_doc_id
        )
        blocks_df = blocks_df.filter(
            within_upper_bound & (F.col("last_doc_id") >= min_doc_id)
        )
    return map_partitions(
        blocks_df,
        lambda batches: _decode_blocks(batches, frequencies_bc.value, between),
        "doc_id long, start long, n_tokens long, ids binary",
    )


def _build_blocks(
    batches: Iterator[pa.RecordBatch], block_tokens: int
) -> Iterator[Columns]:
    """Yield one row per block, with its token counts and its start offset within the partition."""
    block_offset = 0
    for batch in batches:
        token_ids, offsets = from_binary(batch["ids"], TOKEN_ID_DTYPE)
        lengths = np.diff(offsets)
        for start, end in chunk_bounds(lengths, block_tokens):
            block_token_ids = token_ids[offsets[start] : offsets[end]]
            if block_token_ids.max(initial=0) >= 2**PRECISION_BITS:
                raise ValueError(f"Token ids must be below {2**PRECISION_BITS}.")
            counts = np.bincount(block_token_ids)
            yield {
                "start": [block_offset],
                "doc_ids": [batch["doc_id"][start:end].to_pylist()],
                "lengths": [lengths[start:end].tolist()],
                "ids": [block_token_ids.tobytes()],
                "tokens": [np.flatnonzero(counts).tolist()],
                "counts": [counts[counts > 0]],
            }
            block_offset += len(block_token_ids)


def _count_tokens(blocks_df: DataFrame) -> np.ndarray:
    counts_df = blocks_df.selectExpr("inline(arrays_zip(tokens, counts))")
    return _to_dense_array(*counts_df.groupBy("tokens").sum("counts").toArrow().columns)


def _to_dense_array(tokens: pa.ChunkedArray, values: pa.ChunkedArray) -> np.ndarray:
    dense = np.zeros(tokens.to_numpy().max(initial=0) + 1, np.int64)
    dense[tokens.to_numpy()] = values.to_numpy()
    return dense


def _compute_shard_offsets(blocks_df: DataFrame) -> dict[int, int]:
    token_count = F.expr(
        "sum(aggregate(lengths, 0L, (total, length) -> total + length))"
    )
    shard_sizes = dict(sorted(blocks_df.groupBy("shard").agg(token_count).collect()))
    return dict(zip(shard_sizes, accumulate(shard_sizes.values(), initial=0)))


def _encode_blocks(
    batches: Iterator[pa.RecordBatch],
    frequencies: np.ndarray,
    shard_offsets: dict[int, int],
) -> Iterator[Columns]:
    coder = RansCoder(frequencies)
    for block in iter_rows(batches):
        stream, checkpoints = coder.encode(np.frombuffer(block["ids"], TOKEN_ID_DTYPE))
        yield {
            "first_doc_id": block["doc_ids"][:1],
            "last_doc_id": block["doc_ids"][-1:],
            "start": [shard_offsets[block["shard"]] + block["start"]],
            "doc_ids": [block["doc_ids"]],
            "lengths": [block["lengths"]],
            "stream": [stream],
            "checkpoints": [checkpoints],
        }


def _decode_blocks(
    batches: Iterator[pa.RecordBatch],
    frequencies: np.ndarray,
    between: tuple[int, int] | None,
) -> Iterator[Columns]:
    coder = RansCoder(frequencies)
    for block in iter_rows(batches):
        doc_ids, offsets = block["doc_ids"], lengths_to_offsets(block["lengths"])
        start, end = 0, len(doc_ids)
        if between:
            start = sum(doc_id is None or doc_id < between[0] for doc_id in doc_ids)
            end = start + sum(doc_id <= between[1] for doc_id in doc_ids[start:])
        selected_offsets = offsets[start : end + 1]
        token_ids = coder.decode(
            block["stream"],
            block["checkpoints"],
            offsets[-1],
            *selected_offsets[[0, -1]],
        )
        yield {
            "doc_id": doc_ids[start:end],
            "start": block["start"] + selected_offsets[:-1],
            "n_tokens": np.diff(selected_offsets),
            "ids": to_binary(token_ids, selected_offsets - selected_offsets[0]),
        }
