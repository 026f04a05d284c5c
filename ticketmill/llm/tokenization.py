"""Text tokenization with a per-worker word cache.

Most words in a corpus are repeats, and common tokenizers never merge a word with the space or
punctuation that follows it. Each worker therefore encodes a word once and caches its token ids.
"""

import os
from array import array
from collections.abc import Callable, Iterable, Sequence
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from ticketmill.llm.ragged import (
    TOKEN_ID_DTYPE,
    from_binary,
    concat_binary_rows,
    to_binary,
)
from ticketmill.llm.tasks import map_batches, select_texts

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"
TOKENIZED_SCHEMA = "doc_id long, n_tokens long, ids binary"
# Every batch scans the whole cache once, so batches are larger here than elsewhere.
BATCH_BYTES = 6 * 2**20

# Punctuation that starts a new word when it follows a letter.
CLOSING_PUNCTUATION = '!"#$%&)*,.:;?'

_LATIN_LETTERS = "".join(
    filter(str.isalpha, map(chr, [*range(0x80), *range(0xC0, 0x100)]))
)
# Non-ASCII whitespace.
_UNICODE_SPACES = [
    *"\x85\xa0\u1680\u2028\u2029\u202f\u205f\u3000",
    *map(chr, range(0x2000, 0x200B)),
]


def resolve_tokenizer_path(filename: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file in ``directory`` (default: ``$TOKENIZER_DIR``)."""
    return os.path.join(directory or os.environ[TOKENIZER_DIR_ENV_VAR], filename)


def tokenize(
    documents_df: DataFrame, tokenizer_path: str, end_id: int | None = None
) -> DataFrame:
    """Return ``(doc_id, n_tokens, ids)`` for every row, using a Hugging Face tokenizer file.

    The only special token added is ``end_id``, which is also appended to empty and null texts.
    Duplicate rows and rows with a null ``doc_id`` are encoded like any other.
    """
    # Broadcast a single vocabulary. Each worker reuses it, and its cache, across tasks.
    tokenizer = JsonTokenizer(Path(tokenizer_path).read_text(encoding="utf-8"))
    tokenizer_bc = documents_df.sparkSession.sparkContext.broadcast(tokenizer)
    suffix_ids = [] if end_id is None else [end_id]

    def encode_batch(batch):
        return build_token_columns(
            batch["doc_id"], tokenizer_bc.value.encode(batch["text"]), after=suffix_ids
        )

    return map_batches(
        select_texts(documents_df),
        encode_batch,
        TOKENIZED_SCHEMA,
        batch_bytes=BATCH_BYTES,
    )


def build_token_columns(
    doc_ids: pa.Array,
    token_ids: pa.Array,
    before: Sequence[int] = (),
    after: Sequence[int] = (),
) -> dict[str, pa.Array]:
    """Build ``TOKENIZED_SCHEMA`` columns, wrapping each text's ids in ``before`` and ``after``."""
    prefix, suffix = (
        np.array(special_ids, TOKEN_ID_DTYPE).tobytes()
        for special_ids in (before, after)
    )
    token_ids = pc.binary_join_element_wise(prefix, token_ids, suffix, b"")
    n_tokens = pc.divide(pc.binary_length(token_ids), TOKEN_ID_DTYPE.itemsize)
    return {"doc_id": doc_ids, "n_tokens": n_tokens, "ids": token_ids}


def pack_ids(rows: Iterable[list[int]]) -> pa.Array:
    """Pack lists of token ids into a binary column."""
    token_ids, offsets = array("I"), array("q", [0])
    for row in rows:
        token_ids.fromlist(row)
        offsets.append(len(token_ids))
    return to_binary(np.array(token_ids, TOKEN_ID_DTYPE), np.array(offsets))


class WordCache:
    """An LRU cache that encodes texts word by word, calling ``encode_words`` only on cache misses.

    A word starts at a space or line feed that follows non-whitespace, or at a
    ``CLOSING_PUNCTUATION`` character that follows an ASCII letter. When the cached words and token
    ids exceed ``max_bytes``, the least recently used half is evicted.
    """

    def __init__(
        self, encode_words: Callable[[pa.Array], pa.Array], max_bytes: int = 40 * 2**20
    ):
        self._encode_words = encode_words
        self._max_bytes = max_bytes
        self._words = self._ids = pa.array([], pa.binary())
        self._last_used = np.zeros(0, np.int32)
        self._clock = 0

    def encode(self, texts: pa.Array) -> pa.Array:
        """Return the token ids of each text as a binary column."""
        words, offsets = _pretokenize(texts)
        words = words.dictionary_encode()
        return concat_binary_rows(
            self._look_up(words.dictionary).take(words.indices), offsets
        )

    def _look_up(self, words: pa.Array) -> pa.Array:
        while self._words.nbytes + self._ids.nbytes > self._max_bytes:
            self._forget_half()
        # Build the hash table over the batch's words, which are far fewer than the cached words.
        batch_indices = pc.index_in(self._words, words)
        cache_indices = np.full(len(words), -1)
        cache_indices[batch_indices.drop_null().to_numpy()] = pc.indices_nonzero(
            batch_indices.is_valid()
        ).to_numpy()
        is_miss = cache_indices < 0
        if is_miss.any():
            new_words = words.filter(is_miss)
            cache_indices[is_miss] = len(self._words) + np.arange(len(new_words))
            self._words = pa.concat_arrays([self._words, new_words])
            self._ids = pa.concat_arrays(
                [self._ids, self._encode_words(new_words.cast(pa.string()))]
            )
            self._last_used = np.pad(self._last_used, (0, len(new_words)))
        self._clock += 1
        self._last_used[cache_indices] = self._clock
        return self._ids.take(cache_indices)

    def _forget_half(self) -> None:
        recent_indices = np.sort(np.argsort(-self._last_used)[: len(self._words) // 2])
        self._words, self._ids = self._words.take(recent_indices), self._ids.take(
            recent_indices
        )
        self._last_used = self._last_used[recent_indices]


class JsonTokenizer:
    """A wrapper around a Hugging Face tokenizer that encodes Arrow columns.

    Uses a ``WordCache`` if that produces the correct ids for a probe text and all added tokens.
    Otherwise falls back to encoding each text as a whole.
    """

    _PROBE = "It's one of the  12 cases,\nthat is: a.\n\nB \n\tc .\r\nd\xa0 (x) ? inMixed ÉTÉ!!  "

    def __init__(self, definition: str):
        self._definition = definition

    def encode(self, texts: pa.Array) -> pa.Array:
        """Return the token ids of each text as a binary column."""
        return self._cache.encode(texts) if self._cache else self._encode_each(texts)

    @cached_property
    def _library(self) -> Tokenizer:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _cache(self) -> WordCache | None:
        added_tokens = [
            token.content for token in self._library.get_added_tokens_decoder().values()
        ]
        cache = WordCache(self._encode_words)
        probe = pa.array([" ".join([self._PROBE, *added_tokens])])
        return cache if cache.encode(probe) == self._encode_each(probe) else None

    @cached_property
    def _spelling(self) -> dict[int, str]:
        """Map each letter and the leading space to its normalized, pre-tokenized form."""

        def preprocess(text):
            normalizer = self._library.normalizer
            pre_tokenizer = self._library.pre_tokenizer
            text = normalizer.normalize_str(text) if normalizer is not None else text
            if pre_tokenizer is None:
                return text
            return "".join(part for part, _ in pre_tokenizer.pre_tokenize_str(text))

        translation_table = {
            ord(letter): preprocess(letter) for letter in _LATIN_LETTERS
        }
        return translation_table | {
            ord(" "): preprocess(" a").removesuffix(preprocess("a"))
        }

    def _encode_each(self, texts: pa.Array) -> pa.Array:
        encode = self._library.encode_batch_fast
        rows = texts.to_numpy(zero_copy_only=False)
        return pack_ids(encode([row], add_special_tokens=False)[0].ids for row in rows)

    def _encode_words(self, words: pa.Array) -> pa.Array:
        """Encode words, passing Latin-letter words directly to the model for a 3x speedup."""
        is_latin = np.asarray(
            pc.match_substring_regex(words, f"^ [{_LATIN_LETTERS}]+$")
        )
        latin_text = "\n".join(words.filter(is_latin).to_numpy(zero_copy_only=False))
        tokens = map(
            self._library.model.tokenize,
            latin_text.translate(self._spelling).splitlines(),
        )
        fast_path_ids = pack_ids(
            [token.id for token in word_tokens] for word_tokens in tokens
        )
        token_ids = pa.concat_arrays(
            [self._encode_each(words.filter(~is_latin)), fast_path_ids]
        )
        return token_ids.take(
            np.argsort(np.argsort(is_latin, kind="stable"), kind="stable")
        )


def _pretokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return all words, with their leading whitespace, and the word offsets of each text."""
    text_bytes, offsets = from_binary(texts)
    is_boundary = np.zeros(len(text_bytes) + 1, bool)
    is_boundary[1:-1] = (
        (text_bytes[1:] == ord(" ")) | (text_bytes[1:] == ord("\n"))
    ) & (text_bytes[:-1] > ord(" "))
    after_multibyte = np.flatnonzero(is_boundary[1:] & (text_bytes > 127)) + 1
    for space in _UNICODE_SPACES:
        positions = after_multibyte
        for distance, byte in enumerate(reversed(space.encode()), 1):
            positions = positions[text_bytes[positions - distance] == byte]
        is_boundary[positions] = False
    is_letter = (text_bytes | 0x20) - ord("a") < 26
    after_letter = (
        np.flatnonzero(is_letter[:-1] & ~is_letter[1:] & ~is_boundary[1:-1]) + 1
    )
    is_boundary[after_letter] = np.isin(
        text_bytes[after_letter], [*CLOSING_PUNCTUATION.encode()]
    )
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return to_binary(text_bytes, boundaries), np.searchsorted(boundaries, offsets)
