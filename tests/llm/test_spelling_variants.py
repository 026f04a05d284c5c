"""Test k-d tree searches against brute-force pairwise comparison of synthetic words."""

import random
from collections import Counter
from itertools import permutations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.comparing import collect_sorted_rows
from tests.llm.corpus import (
    make_edge_case_rows,
    create_documents_df,
    with_conflicting_columns,
)
from tests.llm.spelling import (
    is_one_edit_apart,
    reference_variant_groups,
    reference_letter_runs,
)
from ticketmill.llm.kd_tree import KdTree
from ticketmill.llm.one_edit import WordIndex, to_code_points
from ticketmill.llm.spelling_variants import group_variants, extract_letter_runs


def create_occurrences_df(spark, counts):
    words = pa.array(list(Counter(counts).elements()), pa.string())
    return with_conflicting_columns(
        spark.createDataFrame(pa.table({"word": words})).selectExpr("*", "1 AS n")
    )


def fixed_length_words_strategy(length):
    return st.lists(
        st.text("abé日", min_size=length, max_size=length), min_size=1, unique=True
    )


@settings(deadline=None)
@given(
    fixed_length_words_strategy(4),
    fixed_length_words_strategy(4) | fixed_length_words_strategy(5),
)
def test_index_finds_each_pair_exactly_once(words, queries):
    alphabet = np.array(sorted(map(ord, "abé日")), np.uint32)
    index = WordIndex(to_code_points(pa.array(words)), alphabet)
    batches = index.near(to_code_points(pa.array(queries)))
    matches = [(queries[q], words[w]) for batch in batches for q, w in zip(*batch)]
    assert sorted(matches) == sorted(
        (q, w) for q in queries for w in words if is_one_edit_apart(q, w)
    )


def test_kd_tree_prunes_most_candidates_without_missing_neighbours():
    points = (
        np.random.default_rng(1)
        .multinomial(9, np.full(14, 1 / 14), 30_000)
        .astype(np.int8)
    )
    queries = points[:100]
    candidates = set(zip(*KdTree.build(points, 8).candidates(queries, down=1, up=1)))
    assert (
        set(zip(*(abs(queries[:, None] - points).sum(axis=2) <= 2).nonzero()))
        <= candidates
    )
    assert len(candidates) < 0.02 * len(queries) * len(points)


@pytest.mark.parametrize("cell_letters", [500_000, 300])
def test_groups_match_brute_force_regardless_of_cell_size(spark, cell_letters):
    rng = random.Random(5)
    words = ["".join(rng.choices("aabcdé", k=rng.randint(1, 6))) for _ in range(1000)]
    # Over a third of the words are anagrams of one another, which no bounding box can separate.
    words += map("".join, permutations("abcdéf"))
    counts = {word: rng.choice([1, 2, 2, 3, 20, 30, 200]) for word in words}
    grouped_df = group_variants(
        create_occurrences_df(spark, counts), min_length=1, cell_letters=cell_letters
    )
    assert collect_sorted_rows(grouped_df) == reference_variant_groups(
        counts, min_length=1
    )


def test_tie_breaking_transitive_variants_and_dominance_threshold(spark):
    counts = {
        "separate": 200,
        "seperate": 20,
        "seperat": 2,
        "sepxrate": 21,
        "speaarte": 2,
    }
    counts |= {
        "colorxed": 2,
        "coloréed": 20,
        "colorzed": 20,
        None: 5,
        "": 5,
        "short": 9,
    }
    assert collect_sorted_rows(
        group_variants(create_occurrences_df(spark, counts | {"separata": 1}))
    ) == [
        ("colorxed", "colorzed", "colorzed", 2, 2, 20),
        ("colorzed", None, "colorzed", 20, 2, None),
        ("coloréed", None, "coloréed", 20, 2, None),
        ("separate", None, "separate", 200, 2, None),
        ("seperat", "seperate", "separate", 2, 1, 20),
        ("seperate", "separate", "separate", 20, 3, 200),
        ("sepxrate", None, "sepxrate", 21, 2, None),
        ("speaarte", None, "speaarte", 2, 0, None),
    ]


def test_handles_edge_case_rows_and_very_long_words(spark):
    long_words = " ".join(
        ["ab" * 20_000, "ab" * 9000 + "b" + "ab" * 10_999, "ab" * 19_999 + "ac"]
    )
    rows = [
        *make_edge_case_rows(long_words=3000),
        *[(70, f"{long_words} ÉTÉRNITÉ×x KELVINSİ")] * 2,
    ]
    words_df = extract_letter_runs(
        with_conflicting_columns(create_documents_df(spark, rows))
    )
    expected = [
        (doc_id, word) for doc_id, text in rows for word in reference_letter_runs(text)
    ]
    assert collect_sorted_rows(words_df) == sorted(expected, key=repr)
    assert collect_sorted_rows(group_variants(words_df)) == reference_variant_groups(
        Counter(word for _, word in expected)
    )


def test_handles_empty_input_and_rejects_invalid_dominance(no_documents):
    assert group_variants(extract_letter_runs(no_documents)).collect() == []
    with pytest.raises(ValueError):
        group_variants(extract_letter_runs(no_documents), dominance=1)
