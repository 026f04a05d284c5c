"""A compressed FM-index over short texts of integer symbols, with matching statistics.

The Burrows-Wheeler transform is stored in a frequency-shaped wavelet tree, which uses less than one
bit per symbol above the entropy. Searches are vectorized across a batch, so the number of steps
depends on the length of the longest text, not on the number of texts.
"""

import numpy as np

from ticketmill.llm.ragged import lengths_to_offsets

_NO_OWNER = np.iinfo(np.int64).max
_LOW_BITS = (np.uint64(1) << np.arange(64, dtype=np.uint64)) - np.uint64(1)


class WaveletTree:
    """A wavelet tree for rank queries. All nodes on a level share one bit vector."""

    def __init__(self, sequence: np.ndarray, alphabet_size: int):
        self.counts = np.bincount(sequence, minlength=alphabet_size)
        frequencies = self.counts.clip(1) / len(sequence)
        self._depths = (
            np.ceil(-np.log2(frequencies)).clip(1) * (self.counts > 0)
        ).astype(np.int8)
        self._codes = _assign_codes(self._depths)
        self._levels, codes = [], self._codes[sequence]
        for level in range(self._depths.max()):
            bits = (codes & 1 << level) != 0
            padded = np.pad(bits, (0, 64 - len(bits) % 64))
            words = np.packbits(padded, bitorder="little").view("<u8")
            self._levels.append(
                (words, lengths_to_offsets(np.bitwise_count(words)), (~bits).sum())
            )
            next_level_size = self.counts[self._depths > level + 1].sum()
            codes = np.concatenate([codes.compress(~bits), codes.compress(bits)])[
                :next_level_size
            ]
        self._leaf_starts = self._descend(
            np.arange(alphabet_size), np.zeros((1, alphabet_size), int)
        )[0]

    @property
    def bits(self) -> int:
        """The total size of all bit vectors, in bits."""
        return sum(64 * len(words) for words, _, _ in self._levels)

    def rank(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Count each symbol's occurrences before each position in its column of ``positions``."""
        ranks = self._descend(symbols, positions) - self._leaf_starts[symbols]
        return np.minimum(ranks, self.counts[symbols])

    def _descend(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        # Sort by descending depth so the symbols still active at each level form a prefix.
        depths = self._depths[symbols]
        order = np.argsort(-depths, kind="stable")
        active_counts = len(symbols) - np.bincount(depths).cumsum()[:-1]
        codes = self._codes[symbols[order]]
        cursors = positions.take(order, axis=1)
        for level, (count, (words, ones_before, zeros)) in enumerate(
            zip(active_counts, self._levels)
        ):
            pos = cursors[:, :count]
            word_index = pos >> 6
            ones = ones_before[word_index] + np.bitwise_count(
                words[word_index] & _LOW_BITS[pos & 63]
            )
            pos -= ones
            pos += (zeros + ones - pos) * (codes[:count] >> level & 1)
        leaf_positions = np.empty_like(cursors)
        leaf_positions[:, order] = cursors
        return leaf_positions


class FMIndex:
    """An FM-index over texts tagged with owner ids. Matches never cross text boundaries."""

    def __init__(
        self,
        symbols: np.ndarray,
        offsets: np.ndarray,
        owners: np.ndarray,
        alphabet_size: int,
    ):
        text = np.insert(symbols + 1, offsets[1:], 0)
        suffix_array, self._shared = _sort_suffixes(text)
        self._preceding = WaveletTree(text[suffix_array - 1], alphabet_size + 1)
        self._first_rows = lengths_to_offsets(self._preceding.counts)
        self._owners = np.repeat(owners, np.diff(offsets) + 1)[suffix_array]

        # Each boundary between adjacent rows has a unique smallest enclosing suffix tree interval.
        self._ends, right_min_owners = _find_next_smaller_lcp(
            self._shared, self._owners
        )
        starts, left_min_owners = _find_next_smaller_lcp(
            self._shared[::-1], self._owners[::-1]
        )
        self._starts = len(text) - starts[::-1]
        self._least_owners = np.full(len(text), _NO_OWNER)
        slots = self._slot(self._starts[1:-1], self._ends[1:-1])
        self._least_owners[slots] = np.minimum(left_min_owners[::-1], right_min_owners)[
            1:-1
        ]

    def matching_statistics(
        self, symbols: np.ndarray, offsets: np.ndarray, owner_limits: np.ndarray
    ) -> np.ndarray:
        """Return the length of the longest match starting at each position of the query texts.

        A query only matches indexed texts whose owner is less than its value in ``owner_limits``.
        Each query is scanned right to left. Backward search extends the match to the left; when that
        fails, the match is truncated on the right to the parent interval in the suffix tree.
        """
        statistics = np.zeros(len(symbols), np.int32)
        (text_ids,) = np.diff(offsets).nonzero()
        pos = offsets[text_ids + 1] - 1
        low, high = np.zeros_like(pos), np.full_like(pos, len(self._owners))
        length = np.zeros_like(pos)
        while len(text_ids):
            symbol = symbols[pos] + 1
            ranks = self._preceding.rank(symbol, np.stack([low, high]))
            new_low, new_high = self._first_rows[symbol] + ranks
            extends = new_low < new_high
            extends[extends] = (
                self._least_owner(new_low[extends], new_high[extends])
                < owner_limits[text_ids[extends]]
            )
            should_advance = extends | (length == 0)
            boundary = np.where(self._shared[low] >= self._shared[high], low, high)
            low = np.where(extends, new_low, self._starts[boundary])
            high = np.where(extends, new_high, self._ends[boundary])
            length = np.where(extends, length + 1, self._shared[boundary].clip(0))
            statistics[pos] = length
            pos = pos - should_advance
            if not (active := pos >= offsets[text_ids]).all():
                text_ids, pos, low, high, length = (
                    a[active] for a in (text_ids, pos, low, high, length)
                )
        return statistics

    def _least_owner(self, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        interval_min_owners = self._least_owners[self._slot(low, high)]
        return np.where(high - low == 1, self._owners[low], interval_min_owners)

    def _slot(self, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        """Return the row at the interval's higher-LCP boundary, unique among multi-row intervals."""
        return np.where(self._shared[low] >= self._shared[high], low, high - 1)


def _assign_codes(depths: np.ndarray) -> np.ndarray:
    """Assign each symbol a prefix code, lowest bit first, so leaves come last on each level."""
    codes = np.zeros(len(depths), np.int32)
    nodes = np.zeros(1, np.int32)
    for level in range(depths.max()):
        nodes = np.concatenate([nodes, nodes | 1 << level])
        (leaves,) = (depths == level + 1).nonzero()
        nodes, codes[leaves] = np.split(nodes, [len(nodes) - len(leaves)])
    return codes


def _sort_suffixes(text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Build the suffix array and longest common prefix (LCP) array by prefix doubling.

    Each 0 terminates a text and is treated as a unique symbol. The LCP array has -1 at both ends.
    """
    size, is_end = len(text), text == 0
    keys = np.where(is_end, is_end.cumsum(), text.astype(np.int64) + size)
    ranks_by_level = []
    while True:
        suffix_array = np.argsort(keys)
        ranks = np.empty(size, np.int32)
        ranks[suffix_array] = (
            np.diff(keys[suffix_array], prepend=keys[suffix_array[0]]) != 0
        ).cumsum()
        if ranks[suffix_array[-1]] == size - 1:
            break
        keys = ranks.astype(np.int64) * size + np.roll(
            ranks, -(2 ** len(ranks_by_level))
        )
        ranks_by_level.append(ranks)
    lcp = np.zeros(size - 1, np.int32)
    for level, ranks in reversed(list(enumerate(ranks_by_level))):
        lcp += (
            ranks[suffix_array[:-1] + lcp] == ranks[suffix_array[1:] + lcp]
        ) * np.int32(2**level)
    return suffix_array, np.pad(lcp, 1, constant_values=-1)


def _find_next_smaller_lcp(
    lcp: np.ndarray, owners: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """For each boundary, return the next with a smaller LCP and the minimum owner between them."""
    last = len(owners)
    next_smaller = np.arange(1, last + 2).clip(max=last)
    min_owners = np.append(owners, _NO_OWNER)
    next_smaller[0], active = last, np.arange(1, last)
    while len(active := active[lcp[next_smaller[active]] >= lcp[active]]):
        successors = next_smaller[active]
        min_owners[active] = np.minimum(min_owners[active], min_owners[successors])
        next_smaller[active] = next_smaller[successors]
    return next_smaller, min_owners
