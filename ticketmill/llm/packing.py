"""Pack tokenized documents into fixed-length training sequences.

Documents longer than a sequence are split into chunks. The histogram of chunk lengths determines
which lengths share a sequence (see ``cutting_stock``). Chunks are then ranked within each length.
A chunk's rank alone determines its sequence and offset, so each task handles only a bounded share
of the chunks.
"""

from collections import Counter
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticketmill.llm.cutting_stock import Pattern, plan_cuts, plan_patterns
from ticketmill.llm.ragged import TOKEN_ID_DTYPE
from ticketmill.llm.tasks import stage

# Chunks are ranked in at most this many groups, plus one per length, to bound the broadcast size.
_MAX_RANK_GROUPS = 2**19
_TOKEN_ID_BYTES = TOKEN_ID_DTYPE.itemsize


def split_into_chunks(tokenized: DataFrame, capacity: int) -> DataFrame:
    """Split ``(doc_id, ids)`` into chunks of ``capacity`` tokens; the last may be shorter.

    Returns ``(doc_id, start, length, doc_tokens, ids)``. Rows with empty or null ids are dropped.
    """
    with_sizes = tokenized.selectExpr(
        "doc_id", "ids", f"length(ids) DIV {_TOKEN_ID_BYTES} AS doc_tokens"
    )
    chunk = f"""struct(start, least(doc_tokens - start, {capacity}) AS length, doc_tokens,
        substring(ids, int(start) * {_TOKEN_ID_BYTES} + 1, {capacity * _TOKEN_ID_BYTES}) AS ids)"""
    return with_sizes.filter("doc_tokens > 0").selectExpr(
        "doc_id",
        f"inline(transform(sequence(0L, doc_tokens - 1, {capacity}), start -> {chunk}))",
    )


def pack(
    tokenized: DataFrame,
    capacity: int,
    max_padding: float = 0.005,
    group_rows: int = 64,
) -> DataFrame:
    """Pack ``(doc_id, ids)``, adding ``sequence_id`` and ``offset`` to ``split_into_chunks`` rows.

    Sequence ids are contiguous from 0. If whole chunks would give a padding ratio above
    ``max_padding``, e.g. when many are just over half a sequence long, some are split further to
    fill the gaps, and the cutting-stock problem is solved again for the new histogram.

    Every row with ids is packed, including duplicates and rows with a null ``doc_id``; other
    columns are ignored. The result is independent of input partitioning. Regardless of length skew,
    chunks are ranked in groups of about ``group_rows`` or two millionths of the total, if larger.
    """
    chunks = stage(split_into_chunks(tokenized, capacity))
    demand = _length_histogram(chunks)
    plan = plan_patterns(demand, capacity)
    if cuts := plan_cuts(plan, capacity, max_padding):
        chunks = _apply_cuts(chunks, demand, cuts, group_rows)
        demand = _length_histogram(chunks)
        plan = plan_patterns(demand, capacity)
    return _join_rank_ranges(
        _rank_within_length(chunks, demand, group_rows), _build_slot_table(plan)
    ).selectExpr(
        *chunks.columns,
        "first_sequence + (rank - first_rank) DIV copies AS sequence_id",
        "first_offset + (rank - first_rank) % copies * length AS offset",
    )


def assemble_sequences(packed: DataFrame, capacity: int, pad_id: int) -> DataFrame:
    """Return ``(sequence_id, doc_ids, lengths, ids)``, with ids padded to ``capacity`` tokens."""
    chunks = F.expr(
        "sort_array(collect_list(struct(offset, doc_id, length, ids))) AS pieces"
    )
    concatenated = "aggregate(pieces.ids, X'', (so_far, ids) -> concat(so_far, ids))"
    padding = pad_id.to_bytes(_TOKEN_ID_BYTES, "little").hex()
    return (
        packed.groupBy("sequence_id")
        .agg(chunks)
        .selectExpr(
            "sequence_id",
            "pieces.doc_id AS doc_ids",
            "pieces.length AS lengths",
            f"rpad({concatenated}, {capacity * _TOKEN_ID_BYTES}, X'{padding}') AS ids",
        )
    )


def _rank_within_length(
    chunks: DataFrame, demand: dict[int, int], group_rows: int
) -> DataFrame:
    """Rank the chunks of each length from 0, using hash groups offset by their cumulative sizes."""
    group_rows = max(group_rows, sum(demand.values()) // _MAX_RANK_GROUPS + 1)
    lengths = range(max(demand, default=0) + 1)
    group_counts = ", ".join(
        str(demand.get(length, 0) // group_rows + 1) for length in lengths
    )
    salted = chunks.selectExpr(
        "*",
        f"pmod(xxhash64(doc_id, start, doc_tokens), array({group_counts})[int(length)]) AS part",
    )
    offset_expr = (
        "sum(count) OVER (PARTITION BY length ORDER BY part) - count AS earlier"
    )
    offsets = (
        salted.groupBy("length", "part")
        .count()
        .selectExpr("length", "part", offset_expr)
    )
    window_spec = "PARTITION BY length, part ORDER BY doc_id, start, doc_tokens, ids"
    return salted.join(F.broadcast(offsets), ["length", "part"]).selectExpr(
        "*", f"earlier + row_number() OVER ({window_spec}) - 1 AS rank"
    )


def _length_histogram(chunks: DataFrame) -> dict[int, int]:
    return dict(chunks.groupBy("length").count().collect())


def _apply_cuts(
    chunks: DataFrame, demand: dict[int, int], cuts: dict[Pattern, int], group_rows: int
) -> DataFrame:
    """Split the lowest-ranked chunks of each length in ``cuts``. Other lengths are not shuffled."""
    rows, next_rank = [], Counter()
    for part_lengths, num_chunks in cuts.items():
        length, first_rank = sum(part_lengths), next_rank[sum(part_lengths)]
        next_rank[length] += num_chunks
        spans = zip(accumulate(part_lengths, initial=0), part_lengths)
        rows += [(length, first_rank, first_rank + num_chunks, *span) for span in spans]
    rows += [
        (length, first_rank, demand[length], 0, length)
        for length, first_rank in next_rank.items()
    ]
    is_affected = F.col("length").isin(*next_rank)
    ranked = _rank_within_length(chunks.filter(is_affected), demand, group_rows)
    split_chunks = _join_rank_ranges(
        ranked, _build_rank_table(rows, "skipped", "taken")
    ).selectExpr(
        "doc_id",
        "start + skipped AS start",
        "taken AS length",
        "doc_tokens",
        f"substring(ids, int(skipped) * {_TOKEN_ID_BYTES} + 1, int(taken) * {_TOKEN_ID_BYTES}) AS ids",
    )
    return chunks.filter(~is_affected).union(stage(split_chunks))


def _build_slot_table(plan: dict[Pattern, int]) -> pa.Table:
    """Map each length in each pattern to its rank range, first sequence id and first offset."""
    rows, next_rank, sequence_id = [], Counter(), 0
    for pattern, num_sequences in plan.items():
        offset = 0
        for length, copies in Counter(pattern).items():
            first_rank = next_rank[length]
            next_rank[length] += num_sequences * copies
            rows.append(
                (length, first_rank, next_rank[length], copies, sequence_id, offset)
            )
            offset += length * copies
        sequence_id += num_sequences
    return _build_rank_table(rows, "copies", "first_sequence", "first_offset")


def _build_rank_table(rows: list[tuple], *extra_columns: str) -> pa.Table:
    names = ["ranked_length", "first_rank", "end_rank", *extra_columns]
    return pa.table(
        list(np.array(rows, np.int64).reshape(-1, len(names)).T), names=names
    )


def _join_rank_ranges(ranked: DataFrame, ranges: pa.Table) -> DataFrame:
    """Broadcast-join a ``_build_rank_table`` result, whose size depends only on the capacity."""
    condition = F.expr(
        "length = ranked_length AND rank >= first_rank AND rank < end_rank"
    )
    return ranked.join(
        F.broadcast(ranked.sparkSession.createDataFrame(ranges)), condition
    )
