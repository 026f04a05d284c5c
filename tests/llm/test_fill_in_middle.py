"""Test byte-level splitting with the sparse index against Python string slicing."""

import re
from hashlib import sha256

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.comparing import assert_matches_definition, collect_sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_edge_case_rows,
    create_documents_df,
    with_conflicting_columns,
)
from ticketmill.llm.fill_in_middle import (
    SentinelTokens,
    MultibyteIndex,
    fill_in_middle,
    restore_text,
)
from ticketmill.llm.queries import fill_in_middle_digests

MARKER_LIKE_TEXTS = ["a <S> b", "<P", "< P > <S ><", "<<M M>>", "é<M>"]
ROWS = [
    *make_edge_case_rows(),
    *enumerate((EDGE_CASE_TEXTS[:-1] + MARKER_LIKE_TEXTS) * 20, 100),
]


def reference_fill_in_middle(doc_id, text, unit, percent):
    text = text or ""
    words = re.findall(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+", text)
    units = words if unit == "words" else text
    digest = sha256(f"42:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    split_draw_a, split_draw_b, sample_draw, order_draw = (
        int(digest[n : n + 8], 16) for n in range(0, 32, 8)
    )
    if not text or re.search("<[PSM]>", text) or sample_draw % 100 >= percent:
        return doc_id, len(units), "plain", None, None, text
    start, end = sorted(
        draw % (len(units) + 1) for draw in (split_draw_a, split_draw_b)
    )
    prefix, middle, suffix = map(
        "".join, (units[:start], units[start:end], units[end:])
    )
    if order_draw % 100 < 80:
        mode = "spm"
        output = f"<S>{suffix}<P>{prefix}<M>{middle}"
    else:
        mode = "psm"
        output = f"<P>{prefix}<S>{suffix}<M>{middle}"
    return doc_id, len(units), mode, len(prefix), len(middle), output


@given(st.text())
def test_index_converts_all_offsets_and_stores_only_non_ascii(text):
    index = MultibyteIndex(np.frombuffer(text.encode(), np.uint8))
    char_offsets = np.arange(len(text) + 1)
    byte_offsets = np.array([len(text[:offset].encode()) for offset in char_offsets])
    assert index.to_bytes(char_offsets).tolist() == byte_offsets.tolist()
    assert index.to_characters(byte_offsets).tolist() == char_offsets.tolist()
    assert len(index) == sum(not character.isascii() for character in text)


@pytest.mark.parametrize(
    "unit, percent", [("words", 50), ("words", 100), ("characters", 100)]
)
def test_edge_case_splits_match_string_slicing(spark, unit, percent):
    result = fill_in_middle(
        with_conflicting_columns(create_documents_df(spark, ROWS)), percent, unit=unit
    )
    assert collect_sorted_rows(result) == sorted(
        (reference_fill_in_middle(*row, unit, percent) for row in ROWS), key=repr
    )


@pytest.mark.parametrize(
    "markers", [SentinelTokens(), SentinelTokens("<|pre|>", "«it's»", "<|suf\\|>")]
)
def test_restore_text_round_trips(spark, markers):
    result = fill_in_middle(
        create_documents_df(spark, ROWS), 100, 50, "characters", seed=7, markers=markers
    )
    restored = result.selectExpr("doc_id", f"{restore_text(markers=markers)} AS text")
    assert collect_sorted_rows(restored) == sorted(
        ((n, text or "") for n, text in ROWS), key=repr
    )


@pytest.mark.parametrize(
    "markers", [("a", "a", "b"), ("", "a", "b"), ("|P|", "|M|", "|S|")]
)
def test_rejects_ambiguous_sentinel_tokens(markers):
    with pytest.raises(ValueError):
        SentinelTokens(*markers)


def test_handles_empty_input_and_null_text(spark, no_documents):
    assert fill_in_middle(no_documents).collect() == []
    assert collect_sorted_rows(
        fill_in_middle(create_documents_df(spark, [(1, None)]))
    ) == [(1, 0, "plain", None, None, "")]


def test_sample_matches_reference_sql(spark, sample):
    result = fill_in_middle_digests(spark, sample)
    assert_matches_definition(result, "fill_in_middle_digests", sample)
