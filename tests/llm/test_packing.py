"""Test that sequence packing places every token exactly once, with little padding."""

from collections import Counter, defaultdict
from functools import cache
from itertools import accumulate, product
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from tests.comparing import assert_same_rows
from tests.llm.corpus import (
    pack_token_ids,
    read_sample_texts,
    unpack_token_ids,
    with_conflicting_columns,
)
from ticketmill.llm import cutting_stock
from ticketmill.llm.cutting_stock import (
    _SimplexSolver,
    find_best_patterns,
    plan_cuts,
    plan_patterns,
)
from ticketmill.llm.packing import assemble_sequences, pack
from ticketmill.llm.queries import packed_pieces
from ticketmill.llm.tokenization import resolve_tokenizer_path


def create_tokenized_df(spark, rows):
    ids = pa.array(
        [
            None if token_ids is None else pack_token_ids(token_ids)
            for _, token_ids in rows
        ],
        pa.binary(),
    )
    columns = {
        "doc_id": pa.array([doc_id for doc_id, _ in rows], pa.int64()),
        "tokens": ids,
    }
    df = with_conflicting_columns(spark.createDataFrame(pa.table(columns)))
    return df.drop("ids").withColumnRenamed("tokens", "ids")


def count_sequences(pieces, capacity):
    """Return the number of sequences, asserting that each is contiguous and fits ``capacity``."""
    sequences = defaultdict(list)
    for piece in pieces:
        sequences[piece.sequence_id].append((piece.offset, piece.length))
    for spans in sequences.values():
        offsets, lengths = zip(*sorted(spans))
        *starts, end = accumulate(lengths, initial=0)
        assert list(offsets) == starts and end <= capacity
    assert sorted(sequences) == list(range(len(sequences)))
    return len(sequences)


def test_knapsack_finds_best_pattern_for_each_length():
    lengths = np.array([11, 7, 5, 3])
    prices = np.array([0.61, 0.42, -0.1, 0.15])
    patterns = find_best_patterns(lengths, prices, 23)
    feasible = [
        p for p in map(np.array, product(range(8), repeat=4)) if p @ lengths <= 23
    ]
    best_values = [max(p @ prices for p in feasible if p[row]) for row in range(4)]
    assert (patterns @ lengths <= 23).all() and patterns.diagonal().all()
    assert patterns @ prices == pytest.approx(best_values)


def test_column_generation_improves_on_greedy_solution(monkeypatch):
    monkeypatch.setattr(
        cutting_stock, "_most_plentiful_first", cutting_stock._fill_longest_first
    )
    # Greedy longest-first packing needs 11,000 sequences here, while a perfect packing needs 9,000.
    demand = {51: 6000, 27: 6000, 26: 6000, 23: 12_000}
    assert _SimplexSolver(*map(np.array, zip(*demand.items())), 100).cost >= 11_000
    assert sum(plan_patterns(demand, 100).values()) <= 9001


@pytest.mark.parametrize("seed", range(25))
def test_plan_size_matches_exhaustive_search(seed):
    rng = np.random.default_rng(seed)
    lengths = rng.choice(range(5, 26), 4, replace=False)
    counts = rng.integers(1, 7, 4)
    patterns = [p for p in product(range(7), repeat=4) if 0 < lengths @ p <= 30]

    @cache
    def min_sequences(remaining):
        residuals = (
            tuple(n - m for n, m in zip(remaining, pattern)) for pattern in patterns
        )
        return min(
            (
                1 + min_sequences(residual)
                for residual in residuals
                if min(residual) >= 0
            ),
            default=0,
        )

    optimum = min_sequences(tuple(counts.tolist()))
    for scale in 1, 1000:
        demand = dict(zip(lengths.tolist(), (scale * counts).tolist()))
        assert sum(plan_patterns(demand, 30).values()) <= scale * optimum + (scale > 1)


@pytest.mark.parametrize(
    "demand", [{513: 10**9}, {1000: 999, 700: 50}, {342: 10**6, 5: 9}]
)
def test_planned_cuts_bring_padding_within_limit(demand):
    cuts = plan_cuts(plan_patterns(demand, 1024), 1024, 0.005)
    new_demand = Counter(demand)
    for parts, count in cuts.items():
        new_demand[sum(parts)] -= count
        for part in parts:
            new_demand[part] += count
    assert min(new_demand.values()) >= 0
    total_tokens = sum(length * count for length, count in demand.items())
    assert (
        sum(plan_patterns(+new_demand, 1024).values())
        <= 1.0052 * total_tokens / 1024 + 1
    )


@pytest.mark.parametrize("most", [1, 5, 10**9])
def test_plan_meets_demand_exactly(most):
    rng = np.random.default_rng(most)
    demand = {int(n): int(rng.integers(1, most + 1)) for n in rng.integers(1, 129, 90)}
    plan = plan_patterns(demand, 128)
    placed_counts = Counter()
    for pattern, count in plan.items():
        assert sum(pattern) <= 128
        for length in pattern:
            placed_counts[length] += count
    assert placed_counts == demand


def test_grouped_ranking_of_skewed_lengths_is_independent_of_partitioning(spark):
    rows = [(n, [n] * (5 if n % 3 else n % 40 + 1)) for n in range(600)]
    documents = create_tokenized_df(spark, rows)
    single_partition, multi_partition = (
        pack(documents.repartition(n), 16, group_rows=20).collect() for n in (1, 4)
    )
    assert_same_rows(single_partition, multi_partition)
    assert count_sequences(single_partition, 16) * 16 <= 1.03 * sum(
        len(ids) for _, ids in rows
    )


@pytest.mark.parametrize(
    "max_padding, sequences, most_pieces", [(1, 100, 110), (0.005, 61, 160)]
)
def test_splits_poorly_fitting_pieces_to_reduce_padding(
    spark, max_padding, sequences, most_pieces
):
    rows = [(n, range(10 * n, 10 * n + (9 if n < 100 else 7))) for n in range(110)]
    pieces = (
        pack(create_tokenized_df(spark, rows), 16, max_padding)
        .orderBy("doc_id", "start")
        .collect()
    )
    assert count_sequences(pieces, 16) == sequences
    assert len(pieces) <= most_pieces
    assert [n for p in pieces for n in unpack_token_ids(p.ids)] == [
        n for _, ids in rows for n in ids
    ]
    assert all(
        unpack_token_ids(p.ids)[-1] == 10 * p.doc_id + p.start + p.length - 1
        for p in pieces
    )


def test_handles_edge_case_rows_and_empty_input(spark):
    rows = [
        (1, None),
        (2, []),
        (None, [7, 8]),
        (3, [9] * 8),
        (3, [9] * 8),
        (4, range(10, 20_013)),
    ]
    packed_df = pack(create_tokenized_df(spark, rows), 8)
    sequences = assemble_sequences(packed_df, 8, pad_id=1).collect()
    assert count_sequences(packed_df.collect(), 8) == len(sequences) == 2503
    token_counts = Counter(
        token for row in sequences for token in unpack_token_ids(row.ids)
    )
    assert token_counts == Counter(
        [1, 1, 1, *(token for _, ids in rows for token in ids or ())]
    )
    (multi_doc_row,) = (row for row in sequences if len(row.doc_ids) > 1)
    assert (multi_doc_row.doc_ids, unpack_token_ids(multi_doc_row.ids)[2:]) == (
        [4, None],
        [20_012, 7, 8, 1, 1, 1],
    )
    assert pack(create_tokenized_df(spark, []), 8).collect() == []


def test_sample_is_packed_losslessly_within_padding_limit(spark, sample):
    pieces = packed_pieces(spark, sample).collect()
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path("byte_bpe_50k.json"))
    expected = []
    for doc_id, text in read_sample_texts(sample).items():
        ids = [*tokenizer.encode(text, add_special_tokens=False).ids, 0]
        for start in range(0, len(ids), 1024):
            piece_ids = ids[start : start + 1024]
            expected.append(
                (
                    doc_id,
                    start,
                    len(piece_ids),
                    crc32(pack_token_ids(piece_ids)),
                    len(ids),
                )
            )
    assert_same_rows([piece[:5] for piece in pieces], expected)
    assert count_sequences(pieces, 1024) * 1024 <= 1.005 * sum(
        piece.length for piece in pieces
    )
