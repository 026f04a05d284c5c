"""Test BPE merging and decoding against the sentencepiece library."""

from hashlib import sha256
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

from tests.comparing import assert_same_rows, collect_sorted_rows
from tests.llm.corpus import make_edge_case_rows, pack_token_ids, read_sample_texts
from ticketmill.llm import sentence_pieces
from ticketmill.llm.queries import sentence_piece_digests
from ticketmill.llm.sentence_pieces import (
    PieceModel,
    decode_pieces,
    encode_pieces,
    merge_symbols,
)
from ticketmill.llm.tokenization import pack_ids, resolve_tokenizer_path


@pytest.fixture(scope="module")
def path():
    return resolve_tokenizer_path("piece_bpe_32k.model")


@pytest.fixture(scope="module")
def library(path):
    return SentencePieceProcessor(model_file=path)


@pytest.fixture(scope="module")
def model(path):
    return PieceModel(Path(path).read_bytes())


def test_merges_lowest_cost_pair_first_and_leftmost_on_ties():
    assert merge_symbols("abc", {"ab": 2, "bc": 1}) == ["a", "bc"]
    assert merge_symbols("aaa", {"aa": 1}) == ["aa", "a"]
    assert merge_symbols("abcd", {"ab": 3, "bc": 1, "bcd": 2}) == ["a", "bcd"]
    assert merge_symbols("", {}) == []


@settings(deadline=None, max_examples=300, database=None)
@given(
    st.lists(st.text("   \n\r\t\u2581\xa0thein;.é\U0001f9a9") | st.text(), min_size=1)
)
def test_encode_matches_library(model, library, texts):
    assert model.encode(pa.array(texts)) == pack_ids(
        library.encode(texts, num_threads=1)
    )


@settings(deadline=None, max_examples=500, database=None)
@given(
    st.lists(st.sampled_from([0, 1, 2, 35, 132, 153, 172, 198, 229, 259, 264, 28705]))
)
def test_decode_matches_library(model, library, ids):
    assert model.decode(pack_ids([ids])) == [library.decode(ids) if ids else ""]


def test_incorrect_merge_fails_validation(path, monkeypatch):
    monkeypatch.setattr(
        sentence_pieces, "merge_symbols", lambda word, costs: list(word)
    )
    with pytest.raises(RuntimeError, match="differ"):
        PieceModel(Path(path).read_bytes()).encode(pa.array(["", "some words"]))


def test_rejects_non_bpe_model(path):
    unigram = ModelProto.FromString(Path(path).read_bytes())
    unigram.trainer_spec.model_type = TrainerSpec.UNIGRAM
    with pytest.raises(ValueError, match="merge type"):
        PieceModel(unigram.SerializeToString())


def test_handles_edge_case_rows_and_empty_input(
    odd_documents, no_documents, path, library
):
    encoded = [
        (doc_id, [1, *library.encode(text or ""), 2])
        for doc_id, text in make_edge_case_rows()
    ]
    expected = [
        (doc_id, pack_token_ids(ids), library.decode(ids)) for doc_id, ids in encoded
    ]
    assert_same_rows(
        decode_pieces(encode_pieces(odd_documents, path), path).collect(), expected
    )
    assert decode_pieces(encode_pieces(no_documents, path), path).collect() == []


def test_decodes_null_and_out_of_vocabulary_ids(spark, path):
    df = spark.createDataFrame(
        [(1, None), (None, pack_token_ids([10**6]))], "doc_id long, ids binary"
    )
    assert collect_sorted_rows(decode_pieces(df, path), "doc_id", "text") == [
        (1, ""),
        (None, " \u2047 "),
    ]


def test_sample_digests_match_library(spark, small_sample, library):
    expected = []
    for doc_id, text in read_sample_texts(small_sample).items():
        ids = library.encode(text, add_bos=True, add_eos=True)
        digests = (
            sha256(payload).hexdigest()
            for payload in (pack_token_ids(ids), library.decode(ids).encode())
        )
        expected.append((doc_id, len(ids), *digests))
    assert_same_rows(sentence_piece_digests(spark, small_sample).collect(), expected)
