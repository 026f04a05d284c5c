"""Match query words to indexed words that are one substitution or deletion away.

A substitution decrements one entry of a word's letter-count vector and increments another, while a
deletion only decrements one. A k-d tree finds the vectors within that distance. The difference
between two vectors identifies the edited letters, so letter order is verified by applying the edit
at every possible position and looking up the result. Anagrams share a single point in the tree and
are never compared pairwise.
"""

from collections.abc import Iterator
from itertools import count

import numpy as np
import pandas as pd
import pyarrow as pa

from ticketmill.llm.kd_tree import KdTree
from ticketmill.llm.ragged import (
    chunk_bounds,
    from_binary,
    lengths_to_offsets,
    concat_ranges,
    to_binary,
)

_LEAF_VECTORS = 12
_VECTORS_PER_SEARCH = 2048
_LETTERS_PER_CHECK = 2**20


def to_code_points(words: pa.Array) -> np.ndarray:
    """Convert a non-empty array of equal-length words to code points, one row per word."""
    content, _ = from_binary(words)
    utf32 = content.tobytes().decode().encode("utf-32-le")
    return np.frombuffer(utf32, "<u4").reshape(len(words), -1)


def letter_counts(words: np.ndarray, alphabet: np.ndarray) -> np.ndarray:
    """Count each letter of the sorted ``alphabet`` in each word, ignoring other letters."""
    letter_indices = np.searchsorted(alphabet, words).clip(max=len(alphabet) - 1)
    flat_indices = letter_indices + len(alphabet) * np.arange(len(words))[:, None]
    counts = np.zeros(
        len(words) * len(alphabet), np.min_scalar_type(-words.shape[1] - 1)
    )
    np.add.at(
        counts, flat_indices[alphabet[letter_indices] == words], counts.dtype.type(1)
    )
    return counts.reshape(len(words), -1)


class _AnagramGroups:
    """Words grouped by their letter-count vector."""

    def __init__(self, words: np.ndarray, alphabet: np.ndarray):
        counts = letter_counts(words, alphabet)
        group_keys = to_binary(
            counts.ravel(), np.arange(len(words) + 1) * len(alphabet)
        )
        group_ids = group_keys.dictionary_encode().indices.to_numpy()
        self.sizes = np.bincount(group_ids)
        self._starts = lengths_to_offsets(self.sizes)[:-1]
        self._words = np.argsort(group_ids)
        self.vectors = counts[self._words[self._starts]]
        # One parity bit per count. Their Hamming distance is a lower bound on the L1 distance.
        bits = 1 << np.arange(len(alphabet), dtype=np.uint64) % 64
        self.parities = np.zeros(len(self.sizes), np.uint64)
        for bit, column in zip(bits, self.vectors.T):
            self.parities ^= bit * (column & 1).astype(bool)

    def words_of(self, group_ids: np.ndarray) -> np.ndarray:
        """Return the concatenated word indices of the given groups."""
        return self._words[
            concat_ranges(self._starts[group_ids], self.sizes[group_ids])
        ]


class WordIndex:
    """An index of distinct, equal-length words. ``alphabet`` must cover all words and queries."""

    def __init__(self, words: np.ndarray, alphabet: np.ndarray):
        self._words, self._alphabet = words, alphabet
        self._anagrams = _AnagramGroups(words, alphabet)
        self._tree = KdTree.build(self._anagrams.vectors, _LEAF_VECTORS)
        # A word's hash is a weighted sum of its letters, so it is cheap to update after an edit.
        for seed in count():
            rng = np.random.default_rng(seed)
            self._weights = rng.integers(2**64, size=words.shape[1], dtype=np.uint64)
            self._spellings = pd.Index(words @ self._weights)
            if self._spellings.is_unique:
                break
            if len(np.unique(words, axis=0)) < len(words):
                raise ValueError("The words of an index must be distinct.")

    def near(self, queries: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of query and word indices, listing each pair one edit apart exactly once.

        Queries must be the same length as the indexed words or one letter longer.
        """
        is_substitution = queries.shape[1] == self._words.shape[1]
        verify = self._replacements if is_substitution else self._deletions
        hashes = (
            queries @ self._weights
            if is_substitution
            else self._hashes_after_deleting(queries)
        )
        query_groups = _AnagramGroups(queries, self._alphabet)
        for start in range(0, len(query_groups.sizes), _VECTORS_PER_SEARCH):
            group_ids, deltas = self._near_vectors(
                query_groups, start, up=int(is_substitution)
            )
            sizes = query_groups.sizes[group_ids]
            for span in chunk_bounds(sizes * queries.shape[1], _LETTERS_PER_CHECK):
                span = slice(*span)
                rows = query_groups.words_of(group_ids[span])
                removed, added = (
                    np.repeat(self._alphabet[letter_indices], sizes[span])
                    for letter_indices in (
                        deltas[span].argmax(axis=1),
                        deltas[span].argmin(axis=1),
                    )
                )
                edits, positions = (queries[rows] == removed[:, None]).nonzero()
                yield verify(queries, hashes, rows[edits], positions, added[edits])

    def _near_vectors(
        self, query_groups: _AnagramGroups, start: int, up: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run one range search. Return each match's query group and query-minus-match vector."""
        span = slice(start, start + _VECTORS_PER_SEARCH)
        index_groups = self._anagrams
        distance = 1 + up
        rows, points = self._tree.candidates(query_groups.vectors[span], down=1, up=up)
        is_candidate = (
            np.bitwise_count(
                query_groups.parities[span][rows] ^ index_groups.parities[points]
            )
            <= distance
        )
        rows = rows[is_candidate] + start
        points = points[is_candidate]
        deltas = query_groups.vectors[rows] - index_groups.vectors[points]
        is_match = abs(deltas).sum(axis=1) == distance
        return rows[is_match], deltas[is_match]

    def _replacements(
        self, queries, hashes, rows, positions, added
    ) -> tuple[np.ndarray, np.ndarray]:
        deltas = added.astype(np.uint64) - queries[rows, positions]
        matches = self._spellings.get_indexer(
            hashes[rows] + deltas * self._weights[positions]
        )
        rows = rows[matches >= 0]
        matches = matches[matches >= 0]
        verified = (queries[rows] != self._words[matches]).sum(axis=1) == 1
        return rows[verified], matches[verified]

    def _deletions(
        self, queries, hashes, rows, positions, _
    ) -> tuple[np.ndarray, np.ndarray]:
        matches = self._spellings.get_indexer(hashes[rows, positions])
        # Deleting any letter of a run gives the same word, so deduplicate by keeping the first.
        mask = (matches >= 0) & (
            (positions == 0)
            | (queries[rows, positions - 1] != queries[rows, positions])
        )
        rows = rows[mask]
        matches = matches[mask]
        positions = positions[mask]
        columns = np.arange(self._words.shape[1])
        shortened = queries[rows[:, None], columns + (columns >= positions[:, None])]
        verified = (shortened == self._words[matches]).all(axis=1)
        return rows[verified], matches[verified]

    def _hashes_after_deleting(self, queries: np.ndarray) -> np.ndarray:
        """Return the hash of every single-letter deletion of each query."""
        deltas = (queries[:, :-1].astype(np.uint64) - queries[:, 1:]) * self._weights
        return np.column_stack([queries[:, 1:] @ self._weights, deltas]).cumsum(axis=1)
