"""Sparse n-gram counts, with a compact serialization for shuffling many records as one row.

Training texts are split into folds, and every count is stored as per-fold contributions: the amount
lost when that fold is held out. A held-out count is then the total minus that fold's contribution.
Contributions are additive, like ordinary counts.
"""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard

from ticketmill.llm.ragged import lengths_to_offsets, row_indices, run_starts
from ticketmill.llm.words import mix64

NUM_FOLDS = 10
# For a contribution: retained whichever fold is held out. For a text to score: no fold is held out.
NO_FOLD = 0

WORD_BITS = 42

_FOLD_BITS, _SPARE_BITS = 4, 64 - WORD_BITS
# Stored as a 64-bit fraction. Multiplying by it spreads a word id across all bits.
_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)
_INT64_DTYPE = np.dtype("<i8")
_MAX_BUFFERED_RECORDS = 1_000_000


@dataclass(frozen=True)
class Records:
    """N-gram records, each a column of ``words`` and ``values`` plus an entry of ``folds``."""

    words: np.ndarray
    folds: np.ndarray
    values: np.ndarray

    def __len__(self) -> int:
        return len(self.folds)

    @classmethod
    def of(
        cls, words: np.ndarray, folds: np.ndarray | int, *values: np.ndarray | int
    ) -> "Records":
        """Build records for the n-grams, broadcasting any scalar fold or value."""
        _, folds, *values = np.broadcast_arrays(words[0], folds, *values)
        return cls(words, folds.astype(np.uint8), np.array(values, _INT64_DTYPE))

    @classmethod
    def join(cls, batches: Sequence["Records"]) -> "Records":
        """Concatenate one or more batches of records."""
        fields = zip(*((batch.words, batch.folds, batch.values) for batch in batches))
        return cls(*map(np.hstack, fields))

    @classmethod
    def gather(cls, batches: Iterable["Records"], min_size: int) -> Iterator["Records"]:
        """Coalesce batches to at least ``min_size`` records each. The last may be smaller."""
        buffer, count = [], 0
        for batch in batches:
            buffer.append(batch)
            count += len(batch)
            if count >= min_size:
                combined, buffer, count = cls.join(buffer), [], 0
                yield combined
        if buffer:
            yield cls.join(buffer)

    @classmethod
    def sum(cls, batches: Iterable["Records"]) -> "Records":
        """Sum one or more batches incrementally, buffering only a few alongside the result."""
        total = []
        for chunk in cls.gather(batches, _MAX_BUFFERED_RECORDS):
            total = [cls.join([*total, chunk]).summed()]
        return total[0]

    @classmethod
    def from_bytes(cls, payload: bytes) -> "Records":
        """Deserialize the output of ``to_bytes``."""
        (order,), vocabulary, folds, *arrays = decompress_arrays(payload)
        words = vocabulary.take(np.array(arrays[:order]))
        values = np.array(arrays[order:])
        return cls(words, folds.astype(np.uint8), values)

    def to_bytes(self) -> bytes:
        """Serialize and compress the records, dictionary-encoding the words."""
        encoded = pa.array(self.words.ravel()).dictionary_encode()
        vocabulary, ranks = np.unique(
            encoded.dictionary.to_numpy(), return_inverse=True
        )
        codes = (
            ranks.astype(np.int32)
            .take(encoded.indices.to_numpy())
            .reshape(self.words.shape)
        )
        return compress_arrays(
            np.array([len(codes)]), vocabulary, self.folds, *codes, *self.values
        )

    def take(self, indices: np.ndarray) -> "Records":
        """Return the records at the given indices."""
        return Records(
            *(
                field.take(indices, -1)
                for field in (self.words, self.folds, self.values)
            )
        )

    def summed(self) -> "Records":
        """Sum values by n-gram and fold. Each n-gram's records are adjacent and sorted by fold."""
        keys = ngram_keys(self.words) | self.folds
        return self._add_runs(keys, np.argsort(keys))

    def by_first_word(self) -> "Records":
        """Sort by first word for better compression, and sum adjacent records with equal keys."""
        keys = ngram_keys(self.words) | self.folds
        sort_order = np.argsort(
            self.words[0].view(np.uint64) << _SPARE_BITS | keys & 2**_SPARE_BITS - 1
        )
        return self._add_runs(keys, sort_order)

    def continuations(self, *positions: int) -> "Records":
        """Count distinct n-grams grouped by the words at ``positions``. Requires summed counts."""
        starts = run_starts(ngram_keys(self.words))
        in_one_fold = np.diff(starts, append=len(self)) == 1
        folds = np.where(in_one_fold, self.folds[starts], NO_FOLD)
        return Records.of(
            self.words[list(positions)].take(starts, 1), folds, 1
        ).summed()

    def tallies(self, context_length: int, num_buckets: int = 3) -> "Records":
        """Compute each context's total and counts-of-counts (1, 2, ...). Requires summed counts.

        The last bucket includes all higher counts. A context is the first ``context_length`` words
        of an n-gram; the empty context is represented by the n-gram order.
        """
        starts = run_starts(ngram_keys(self.words))
        contexts = self.words[:context_length].take(starts, 1)
        contexts = (
            contexts if context_length else np.full((1, len(starts)), len(self.words))
        )
        unique_idx, context_ids = _factorize(ngram_keys(contexts))
        delta_ids, folds, deltas = self._lost_tallies(starts, context_ids, num_buckets)
        residuals = _summarize_groups(
            context_ids, _sum_runs(self.values[0], starts), num_buckets
        )
        for residual, delta in zip(residuals, deltas):
            np.subtract.at(residual, delta_ids, delta.astype(residual.dtype))
        (residual_ids,) = residuals.any(axis=0).nonzero()
        output_ids = np.concatenate([residual_ids, delta_ids])
        values = np.hstack([residuals.take(residual_ids, 1), deltas])
        folds = np.concatenate([np.full(len(residual_ids), NO_FOLD, np.uint8), folds])
        sort_order = np.argsort(output_ids, kind="stable")
        words = contexts.take(unique_idx[output_ids[sort_order]], 1)
        return Records(words, folds[sort_order], values.take(sort_order, 1))

    def _lost_tallies(
        self, starts: np.ndarray, context_ids: np.ndarray, num_buckets: int
    ) -> tuple:
        """Return context ids, folds and the statistics to subtract when each fold is held out."""
        (fold_idx,), (counts,) = (self.folds != NO_FOLD).nonzero(), self.values
        ngram_ids = row_indices(np.diff(starts, append=len(self)))[fold_idx]
        folds = self.folds[fold_idx]
        totals = _sum_runs(counts, starts)[ngram_ids]
        context_ids = context_ids[ngram_ids]
        unique_idx, pair_ids = _factorize(context_ids << _FOLD_BITS | folds)
        deltas = _summarize_groups(pair_ids, totals, num_buckets) - _summarize_groups(
            pair_ids, totals - counts[fold_idx], num_buckets
        )
        return context_ids[unique_idx], folds[unique_idx], deltas

    def _add_runs(self, keys: np.ndarray, sort_order: np.ndarray) -> "Records":
        starts = run_starts(keys.take(sort_order))
        first_idx = sort_order.take(starts)
        sums = _sum_runs(self.values.take(sort_order, 1), starts)
        return Records(self.words.take(first_idx, 1), self.folds.take(first_idx), sums)


class CountLookup:
    """Lookup table over summed records that supports holding out any one fold."""

    def __init__(self, records: Records):
        keys = ngram_keys(records.words)
        starts = run_starts(keys)
        self._index = _KeyIndex(keys[starts])
        fold_masks = _sum_runs(1 << records.folds.astype(_INT64_DTYPE), starts)
        # Each entry packs an n-gram's first record index above a bitmask of its folds.
        self._entries = starts << NUM_FOLDS + 1 | fold_masks
        totals = _sum_runs(records.values, starts)
        self._totals, self._shares = (
            _downcast(array) for array in (totals, records.values)
        )

    @property
    def single_words(self) -> np.ndarray:
        """The word ids of a unigram table, in index order."""
        return (self._index.keys[:-1] >> _FOLD_BITS).view(_INT64_DTYPE)

    def numbers(self, words: Sequence[np.ndarray]) -> np.ndarray:
        """Return each n-gram's index in the table, or -1 if it is missing."""
        return self._index.find(ngram_keys(words))

    def known(self, words: Sequence[np.ndarray], folds: np.ndarray) -> tuple:
        """Return the input indices and values of matched n-grams, holding out each one's fold."""
        table_idx = self.numbers(words)
        (matched_idx,) = (table_idx >= 0).nonzero()
        table_idx = table_idx.take(matched_idx)
        fold_bits = 1 << folds.take(matched_idx)
        entries = self._entries.take(table_idx)
        values = self._totals.take(table_idx, 0)
        (held_out_idx,) = (entries & fold_bits > 1 << NO_FOLD).nonzero()
        entries = entries.take(held_out_idx)
        fold_bits = fold_bits.take(held_out_idx)
        deltas = self._shares.take(
            (entries >> NUM_FOLDS + 1) + np.bitwise_count(entries & fold_bits - 1), 0
        )
        values = values.T.astype(_INT64_DTYPE, order="C")
        for totals, delta in zip(values, deltas.T):
            totals[held_out_idx] -= delta
        return matched_idx, values

    def get(self, words: Sequence[np.ndarray], folds: np.ndarray) -> np.ndarray:
        """Return the values from ``known`` for all n-grams, with zeros for missing ones."""
        matched_idx, matched_values = self.known(words, folds)
        values = np.zeros((len(matched_values), len(folds)), _INT64_DTYPE)
        values[:, matched_idx] = matched_values
        return values


class _KeyIndex:
    """Bucket index over sorted, uniformly distributed keys, whose values predict their positions."""

    def __init__(self, keys: np.ndarray):
        self.keys = np.append(keys, np.uint64(2**64 - 1))
        span = int(keys.max(initial=self.keys[0]) - self.keys[0])
        self._shift = max(0, span.bit_length() - (3 * len(keys)).bit_length())
        slots = (keys - self.keys[0] >> self._shift).view(_INT64_DTYPE)
        self._first_in_slot = lengths_to_offsets(np.bincount(slots)).astype(np.int32)

    def find(self, keys: np.ndarray) -> np.ndarray:
        """Return the position of each key, or -1 if it is missing."""
        slots = (keys - self.keys[0] >> self._shift).view(_INT64_DTYPE)
        positions = self._first_in_slot.take(slots, mode="clip").astype(_INT64_DTYPE)
        (unresolved,) = (self.keys[positions] < keys).nonzero()
        positions[unresolved] += 1
        unresolved = unresolved[self.keys[positions[unresolved]] < keys[unresolved]]
        positions[unresolved] = np.searchsorted(self.keys, keys[unresolved])
        return (positions + 1) * (self.keys[positions] == keys) - 1


def ngram_keys(words: Sequence[np.ndarray]) -> np.ndarray:
    """Return the word id or a 60-bit multi-word hash, shifted left to reserve the fold bits."""
    keys = words[0].view(np.uint64)
    for word in words[1:]:
        keys = mix64(keys * _GOLDEN_RATIO + word.view(np.uint64))
    return keys << _FOLD_BITS


def compress_arrays(*arrays: np.ndarray) -> bytes:
    """Compress integer arrays as byte planes, delta-encoding those sorted in ascending order."""
    header, planes = [len(arrays)], []
    for array in arrays:
        is_sorted = bool((array[1:] >= array[:-1]).all())
        values = np.append(array[:1], np.diff(array)) if is_sorted else array
        width = ((int(np.bitwise_or.reduce(values)) % 2**64).bit_length() + 7) // 8
        header += [len(values), width, is_sorted]
        planes += [(values >> 8 * byte).astype(np.uint8) for byte in range(width)]
    header = np.array(header, "<u4").tobytes()
    size = len(header) + sum(map(len, planes))
    stream = zstandard.ZstdCompressor(level=1).compressobj(size)
    # Flush a block after each plane so that it gets its own entropy table.
    blocks = [
        stream.compress(chunk) + stream.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK)
        for chunk in (header, *planes)
    ]
    return b"".join([*blocks, stream.flush()])


def decompress_arrays(payload: bytes) -> list[np.ndarray]:
    """Decompress the output of ``compress_arrays`` into 64-bit integer arrays."""
    decompressed = np.frombuffer(zstandard.decompress(payload), np.uint8)
    offset = 4 + 12 * int(decompressed[:4].view("<u4")[0])
    arrays = []
    for size, width, is_sorted in (
        decompressed[4:offset].view("<u4").reshape(-1, 3).tolist()
    ):
        values = np.zeros(size, _INT64_DTYPE)
        for byte in range(width):
            values.view(np.uint8)[byte::8] = decompressed[offset : offset + size]
            offset += size
        arrays.append(values.cumsum() if is_sorted else values)
    return arrays


def _sum_runs(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Sum runs along the last axis. Avoids ``add.reduceat``, which is slow for many short runs."""
    ends = np.append(starts, values.shape[-1])[1:] - 1
    return np.diff(values.cumsum(axis=-1).take(ends, -1), prepend=0)


def _factorize(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return one position per distinct key, in key order, and each input key's integer code."""
    unique_keys, codes = np.unique(keys, return_inverse=True)
    positions = np.empty(len(unique_keys), _INT64_DTYPE)
    positions[codes] = np.arange(len(keys))
    return positions, codes


def _summarize_groups(
    group_ids: np.ndarray, counts: np.ndarray, num_buckets: int
) -> np.ndarray:
    """Return each group's total and counts-of-counts, with higher counts in the last bucket."""
    sums = np.bincount(group_ids, counts)
    buckets = counts.clip(max=num_buckets).astype(np.uint8)
    stats = np.empty(
        (num_buckets + 1, len(sums)), np.int32 if counts.sum() < 2**31 else _INT64_DTYPE
    )
    stats[0] = sums
    for bucket in range(1, num_buckets + 1):
        stats[bucket] = np.bincount(group_ids[buckets == bucket], minlength=len(sums))
    return stats


def _downcast(values: np.ndarray) -> np.ndarray:
    """Transpose to one row per record and downcast to the smallest signed dtype that fits."""
    dtype = np.min_scalar_type(-int(abs(values).max(initial=0)) - 1)
    return values.T.astype(dtype, order="C")
