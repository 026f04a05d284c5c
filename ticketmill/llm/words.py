"""Tokenize text on ASCII whitespace and hash the resulting words."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from ticketmill.llm.ragged import from_binary, lengths_to_offsets

# Word separators, written as the body of a regex character class.
SEPARATORS = r"\x20\x09-\x0D"

# Words up to this length use vectorized hashing in 8-byte chunks; longer ones are hashed one by one.
_SHORT_WORD_BYTES = 32
# Unused bits in a 64-bit chunk, indexed by the number of bytes used (0 to 8).
_UNUSED_BITS = np.arange(64, -1, -8).astype(np.uint64)


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts into a flat array of words and the start offset of each text in that array."""
    word_lists = pc.ascii_split_whitespace(texts)
    words = word_lists.flatten()
    non_empty = pc.binary_length(words).to_numpy() > 0
    offsets = lengths_to_offsets(non_empty)[word_lists.offsets.to_numpy()]
    return words if non_empty.all() else words.filter(non_empty), offsets


def hash_words(words: pa.Array) -> np.ndarray:
    """Return a platform-independent unsigned 64-bit hash of each word."""
    encoded = words.cast(pa.binary()).dictionary_encode()
    distinct = encoded.dictionary.to_numpy(zero_copy_only=False)
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, distinct), np.uint64, len(distinct)
    )
    return hashes[encoded.indices.to_numpy()]


def hash_texts(
    texts: pa.Array, before: int = 0, after: int = 0
) -> tuple[np.ndarray, np.ndarray]:
    """Return a 64-bit hash of every word and the start offset of each text's hashes.

    ``before`` and ``after`` set the number of padding entries around each text's words. The hashes
    are computed directly from the text bytes and differ from those of ``hash_words``.
    """
    parts = b" " + b". " * before, texts.cast(pa.binary()), b" ." * after + b" " * 8
    content, offsets = from_binary(pc.binary_join_element_wise(*parts, b""))
    is_space = (content == 0x20) | (content - np.uint8(0x09) <= 0x0D - 0x09)
    boundaries = np.flatnonzero(is_space[1:] != is_space[:-1])
    starts = boundaries[::2] + 1
    lengths = boundaries[1::2] - boundaries[::2]
    uint64_view = np.ndarray(len(content) - 7, "<u8", content, strides=1)

    def read_chunks(positions: np.ndarray, remaining: np.ndarray) -> np.ndarray:
        return uint64_view[positions] << _UNUSED_BITS.take(remaining, mode="clip")

    hashes, pending = read_chunks(starts, lengths) + lengths.view(
        np.uint64
    ), np.flatnonzero(lengths > 8)
    for consumed in range(8, _SHORT_WORD_BYTES, 8):
        remaining = lengths[pending] - consumed
        hashes[pending] = mix64(hashes[pending]) + read_chunks(
            starts[pending] + consumed, remaining
        )
        pending = pending[remaining > 8]
    long_words = (
        content[start : start + size]
        for start, size in zip(starts[pending], lengths[pending])
    )
    hashes[pending] = np.fromiter(map(xxhash.xxh3_64_intdigest, long_words), np.uint64)
    return mix64(hashes), np.searchsorted(starts, offsets)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective bit mixer, to unsigned 64-bit integers."""
    mixed = values ^ values >> 30
    mixed *= np.uint64(0xBF58476D1CE4E5B9)
    mixed ^= mixed >> 27
    mixed *= np.uint64(0x94D049BB133111EB)
    mixed ^= mixed >> 31
    return mixed
