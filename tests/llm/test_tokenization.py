"""Test that per-word encoding produces the same token IDs as encoding whole texts."""

import json
from functools import cache
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.comparing import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_edge_case_rows,
    pack_token_ids,
    generate_text,
)
from ticketmill.llm.tokenization import (
    JsonTokenizer,
    WordCache,
    tokenize,
    resolve_tokenizer_path,
)

TOKENIZER_FILES = ["byte_bpe_50k.json", "word_bpe_49k.json"]
FRAGMENTS = [*"  \n\n\t\r\x01\x1f\x85\xa0\u2003\u0301aZ9'.(!#$\"éÿßİ×日"]
FRAGMENTS += ["'s", "the", "<|endoftext|>"]


@cache
def both(name):
    path = resolve_tokenizer_path(name)
    return JsonTokenizer(Path(path).read_text(encoding="utf-8")), Tokenizer.from_file(
        path
    )


@pytest.mark.parametrize("name", TOKENIZER_FILES)
@settings(deadline=None, max_examples=300, database=None)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join), min_size=1)
)
def test_whitespace_encoding_matches_library(name, texts):
    cached, reference = both(name)
    expected = [
        pack_token_ids(reference.encode(text, add_special_tokens=False).ids)
        for text in texts
    ]
    assert cached.encode(pa.array(texts)).to_pylist() == expected


@pytest.mark.parametrize("name", TOKENIZER_FILES)
def test_latin_character_encoding_matches_library(name):
    cached, reference = both(name)
    texts = [f"a {chr(code)} b{chr(code)}C{chr(code)}." for code in range(0x250)]
    expected = [
        pack_token_ids(reference.encode(text, add_special_tokens=False).ids)
        for text in texts
    ]
    assert cached.encode(pa.array(texts)).to_pylist() == expected


def test_falls_back_to_whole_texts_when_per_word_encoding_is_unsupported():
    config = json.loads(
        Path(resolve_tokenizer_path(TOKENIZER_FILES[0])).read_text(encoding="utf-8")
    )
    config["pre_tokenizer"]["add_prefix_space"] = True
    reference = Tokenizer.from_str(json.dumps(config))
    texts = EDGE_CASE_TEXTS[1:]
    ids = JsonTokenizer(json.dumps(config)).encode(pa.array(texts))
    assert ids.to_pylist() == [
        pack_token_ids(reference.encode(text).ids) for text in texts
    ]


def test_cache_encodes_each_word_once_until_full():
    cache_misses = []

    def fake_encode(words):
        cache_misses.extend(words.to_pylist())
        return words.cast(pa.binary())

    texts = pa.array([generate_text(seed, 500) for seed in range(4)])
    for max_bytes, expect_reencoding in ((10**6, False), (500, True)):
        cache_misses.clear()
        word_cache = WordCache(fake_encode, max_bytes)
        for batch in (texts[:2], texts[2:], texts):
            assert word_cache.encode(batch) == batch.cast(pa.binary())
        assert (len(cache_misses) > len(set(cache_misses))) == expect_reencoding


def test_handles_edge_case_rows_and_empty_input(odd_documents, no_documents):
    path = resolve_tokenizer_path(TOKENIZER_FILES[0])
    reference = both(TOKENIZER_FILES[0])[1]
    encoded = [
        (doc_id, [*reference.encode(text or "").ids, 0])
        for doc_id, text in make_edge_case_rows()
    ]
    expected = [(doc_id, len(ids), pack_token_ids(ids)) for doc_id, ids in encoded]
    assert_same_rows(tokenize(odd_documents, path, end_id=0).collect(), expected)
    assert tokenize(no_documents, path).collect() == []


def test_invalid_utf8_is_read_as_replacement_character(spark):
    # The first value is deliberately invalid UTF-8.
    df = spark.sql(
        "SELECT 1 AS doc_id, string(col1) AS text FROM VALUES X'61FF', X'61EFBFBD'"
    )
    invalid_row, replacement_row = tokenize(
        df, resolve_tokenizer_path(TOKENIZER_FILES[0])
    ).collect()
    assert invalid_row == replacement_row
