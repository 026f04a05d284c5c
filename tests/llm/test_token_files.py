"""Test that token files round-trip losslessly and that corruption is detected."""

from zlib import crc32

import numpy as np
import pytest
from pyspark.errors import AnalysisException
from tokenizers import Tokenizer

from tests.comparing import assert_same_rows, collect_sorted_rows
from tests.llm.corpus import make_edge_case_rows, pack_token_ids, read_sample_texts
from ticketmill.llm.queries import token_file_checksums
from ticketmill.llm.rans import (
    PRECISION_BITS,
    RansCoder,
    CorruptBlockError,
    scale_frequencies,
)
from ticketmill.llm.token_files import read_token_files, write_token_files
from ticketmill.llm.tokenization import resolve_tokenizer_path


@pytest.fixture(scope="module")
def path():
    return resolve_tokenizer_path("word_bpe_49k.json")


def make_encoded_block(size, vocab_size=5000):
    ids = (np.random.default_rng(size).zipf(1.3, size) % vocab_size).astype("<u4")
    coder = RansCoder(scale_frequencies(np.bincount(ids, minlength=1)))
    return ids, coder, *coder.encode(ids)


@pytest.mark.parametrize("vocabulary", [1, 2, 5000])
@pytest.mark.parametrize("size", [0, 1, 512, 513, 1025, 70_001])
def test_block_round_trips(size, vocabulary):
    ids, coder, stream, checkpoints = make_encoded_block(size, vocabulary)
    assert coder.decode(stream, checkpoints, size, 0, size).tolist() == ids.tolist()


def test_compressed_size_is_close_to_entropy():
    ids, _, stream, _ = make_encoded_block(1_200_000)
    counts = np.unique(ids, return_counts=True)[1]
    assert 8 * len(stream) == pytest.approx(
        -(counts * np.log2(counts / len(ids))).sum(), rel=0.01
    )


def test_rarest_token_keeps_nonzero_frequency():
    frequencies = scale_frequencies(np.array([10**15, 0, 1]))
    assert frequencies.tolist() == [2**PRECISION_BITS - 1, 0, 1]


def test_corruption_is_detected_and_isolated_to_its_segment():
    ids, coder, stream, checkpoints = make_encoded_block(50_000)
    # Simulate corruption with a truncated stream and a flipped bit.
    for corrupted in (stream[:40], bytes([stream[0] ^ 1]) + stream[1:]):
        with pytest.raises(CorruptBlockError):
            coder.decode(corrupted, checkpoints, len(ids), 0, len(ids))
    intact_ids = coder.decode(corrupted, checkpoints, len(ids), 40_000, 45_000)
    assert intact_ids.tolist() == ids[40_000:45_000].tolist()


def test_edge_case_rows_round_trip_in_order_and_support_range_reads(
    spark, odd_documents, path, output_dir
):
    write_token_files(odd_documents, output_dir, path, block_tokens=300)
    rows = (
        read_token_files(spark, output_dir)
        .orderBy("start", "n_tokens", "doc_id")
        .collect()
    )
    tokenizer = Tokenizer.from_file(path)
    expected = [
        (doc_id, pack_token_ids(tokenizer.encode(text or "").ids))
        for doc_id, text in make_edge_case_rows()
    ]
    assert_same_rows([(row.doc_id, row.ids) for row in rows], expected)
    assert [row.doc_id for row in rows] == [
        None,
        None,
        *sorted(row.doc_id for row in rows[2:]),
    ]
    assert [row.start for row in rows[1:]] == [
        row.start + row.n_tokens for row in rows[:-1]
    ]

    rows_in_range = read_token_files(spark, output_dir, between=(4, 50)).collect()
    assert_same_rows(rows_in_range, [row for row in rows[2:] if 4 <= row.doc_id <= 50])


def test_writes_empty_table_and_refuses_to_overwrite(
    spark, no_documents, path, output_dir
):
    write_token_files(no_documents, output_dir, path)
    assert collect_sorted_rows(read_token_files(spark, output_dir)) == []
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        write_token_files(no_documents, output_dir, path)


def test_sample_round_trip_matches_library_encoding(spark, sample, path):
    tokenizer = Tokenizer.from_file(path)
    expected = []
    start = 0
    for doc_id, text in sorted(read_sample_texts(sample).items()):
        ids = [*tokenizer.encode(text, add_special_tokens=False).ids, 2]
        expected.append((doc_id, start, len(ids), crc32(pack_token_ids(ids))))
        start += len(ids)
    assert_same_rows(token_file_checksums(spark, sample).collect(), expected)
