"""Test the FM-index against substring search and passage removal against a brute-force reference."""

import random
from hashlib import sha256
from itertools import chain

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.comparing import assert_matches_definition, assert_same_rows
from tests.llm.corpus import (
    make_edge_case_rows,
    generate_text,
    read_sample_texts,
    create_documents_df,
    with_conflicting_columns,
    words_of,
)
from ticketmill.llm.fm_index import FMIndex, WaveletTree
from ticketmill.llm.queries import repeated_word_counts
from ticketmill.llm.ragged import lengths_to_offsets
from ticketmill.llm.repeated_passages import (
    remove_spans,
    remove_repeats,
    find_repeated_spans,
)


def text_owner_strategy(alphabet):
    return st.lists(
        st.tuples(st.text(alphabet, max_size=40), st.integers(-3, 3)), min_size=1
    )


def to_index_arrays(text_owner_pairs):
    texts, owners = zip(*text_owner_pairs)
    symbols = np.array([ord(letter) - ord("a") for letter in chain(*texts)], np.int32)
    return symbols, lengths_to_offsets([len(text) for text in texts]), np.array(owners)


def reference_kept_words(rows, window):
    def extract_ngrams(text):
        words = words_of(text)
        return [tuple(words[n : n + window]) for n in range(len(words) - window + 1)]

    first_doc_ids = {}
    for doc_id, text in sorted(rows, key=lambda row: row[0]):
        for ngram in extract_ngrams(text):
            first_doc_ids.setdefault(ngram, doc_id)
    for doc_id, text in rows:
        starts = [
            n
            for n, ngram in enumerate(extract_ngrams(text))
            if first_doc_ids[ngram] < doc_id
        ]
        removed = {start + n for start in starts for n in range(window)}
        yield doc_id, [
            w for n, w in enumerate(words_of(text)) if n not in removed
        ], len(removed)


def test_wavelet_tree_rank_and_compression():
    rng = np.random.default_rng(0)
    sequence = rng.zipf(1.5, 20_000) % 900
    tree = WaveletTree(sequence, 1000)
    symbols = np.arange(1000)
    positions = rng.integers(0, len(sequence) + 1, (2, 1000))
    expected = [
        [(sequence[:end] == n).sum() for n, end in enumerate(row)] for row in positions
    ]
    assert tree.rank(symbols, positions).tolist() == expected
    probabilities = tree.counts[tree.counts > 0] / len(sequence)
    assert (
        tree.bits / len(sequence) < 1 - (probabilities * np.log2(probabilities)).sum()
    )


@settings(deadline=None, max_examples=200, database=None)
@given(
    text_owner_strategy("ab") | text_owner_strategy("abc"),
    text_owner_strategy("ab") | text_owner_strategy("abcd"),
)
def test_matching_statistics_return_longest_matches_in_earlier_texts(indexed, queries):
    def longest_match_length(suffix, query_owner):
        earlier_texts = "|".join(text for text, owner in indexed if owner < query_owner)
        return max(
            length
            for length in range(len(suffix) + 1)
            if suffix[:length] in earlier_texts
        )

    statistics = FMIndex(*to_index_arrays(indexed), 4).matching_statistics(
        *to_index_arrays(queries)
    )
    expected = [
        longest_match_length(text[n:], query_owner)
        for text, query_owner in queries
        for n in range(len(text))
    ]
    assert statistics.tolist() == expected


@pytest.mark.parametrize("window, crowd", [(1, 4096), (9, 4096), (9, 3), (50, 8)])
def test_removes_exactly_the_repeated_windows(spark, window, crowd):
    rng = random.Random(window)
    shared_words = words_of(generate_text(0, 400)) + ["again"] * 150

    def generate_passage():
        if rng.random() < 0.4:
            return rng.choices("ab", k=rng.randrange(30))
        start = rng.choice([0, rng.randrange(len(shared_words))])
        return shared_words[
            start : start + rng.choice([window - 1, window, window + 1, 130])
        ]

    ids = rng.sample(range(-500, 500), 150)
    rows = [
        (doc_id, " ".join(generate_passage() + generate_passage() + generate_passage()))
        for doc_id in ids
    ]
    documents = create_documents_df(spark, rows)
    spans = find_repeated_spans(documents, window, shard_words=5000, crowd=crowd)
    edited_rows = remove_spans(documents, spans).collect()
    actual = [
        (row.document.doc_id, words_of(row.kept_text), row.n_removed)
        for row in edited_rows
    ]
    assert_same_rows(actual, reference_kept_words(rows, window))


def test_handles_edge_case_rows_and_empty_input(spark, no_documents):
    long_text = dict(make_edge_case_rows())[50]
    passage = generate_text(1, 80)
    expected_edits = {
        (70, f"Before\n\nit:\t{passage}  and after.\n"): "Before\n\nit:\tand after.\n",
        (70, f"Same id, {passage}"): "Same id, ",
        (71, f"{long_text} End"): "End",
        (72, long_text.replace(" ", "\n")): None,
    }
    unchanged_rows = [
        *make_edge_case_rows(),
        (None, passage),
        (73, generate_text(5, 70)),
        (74, f"{generate_text(6, 60)} " * 2),
    ]
    documents = with_conflicting_columns(
        create_documents_df(spark, [*unchanged_rows, *expected_edits])
    )
    deduplicated_df = remove_repeats(documents)
    assert deduplicated_df.columns == documents.columns
    edited_rows = [
        (doc_id, text) for (doc_id, _), text in expected_edits.items() if text
    ]
    assert_same_rows(
        deduplicated_df.select("doc_id", "text").collect(), unchanged_rows + edited_rows
    )
    assert remove_repeats(no_documents).collect() == []


def test_sample_matches_query_definition(spark, sample):
    assert_matches_definition(
        repeated_word_counts(spark, sample), "repeated_word_counts", sample
    )


def test_sample_matches_brute_force(spark, sample):
    expected = [
        (
            doc_id,
            len(kept_words) + n_removed,
            n_removed,
            sha256(" ".join(kept_words).encode()).hexdigest(),
        )
        for doc_id, kept_words, n_removed in reference_kept_words(
            read_sample_texts(sample).items(), 50
        )
    ]
    assert_same_rows(repeated_word_counts(spark, sample).collect(), expected)
