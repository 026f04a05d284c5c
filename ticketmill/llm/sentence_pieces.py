"""Encoding and decoding with a SentencePiece BPE model.

Text is first split into characters. A priority queue holds every adjacent pair that forms a
vocabulary piece, ordered by highest score and then leftmost position. Pairs are merged in that
order until the queue is empty. Out-of-vocabulary symbols use byte fallback.
"""

import re
from collections.abc import Sequence
from functools import cached_property
from heapq import heapify, heappop, heappush
from itertools import groupby, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

from ticketmill.llm.ragged import TOKEN_ID_DTYPE, from_binary
from ticketmill.llm.tasks import map_batches, select_texts
from ticketmill.llm.tokenization import (
    BATCH_BYTES,
    CLOSING_PUNCTUATION,
    TOKENIZED_SCHEMA,
    WordCache,
    pack_ids,
    build_token_columns,
)

_SPACE_SYMBOL = "▁"
_REPLACEMENT_CHAR = "\N{REPLACEMENT CHARACTER}"
_PIECE_TYPE = ModelProto.SentencePiece
_WORDS_PER_CHECK = 20_000


def encode_pieces(
    documents: DataFrame,
    model_path: str,
    add_bos_eos: bool = True,
    decode_again: bool = False,
) -> DataFrame:
    """Encode each row as ``(doc_id, n_tokens, ids)``, optionally adding BOS and EOS tokens.

    In each batch, every uncached word and one full text are validated against the sentencepiece
    library, and any mismatch fails the job. Empty and null texts produce only the special tokens.
    Duplicate rows and rows with a null ``doc_id`` are encoded normally; other columns are ignored.

    ``decode_again`` adds the ``text`` column that ``decode_pieces`` would return, in the same pass.
    """
    model = PieceModel(Path(model_path).read_bytes())
    bos_eos = model.markers if add_bos_eos else ()
    model_bc = documents.sparkSession.sparkContext.broadcast(model)

    def encode(batch):
        columns = build_token_columns(
            batch["doc_id"], model_bc.value.encode(batch["text"]), *bos_eos
        )
        return columns | (
            {"text": model_bc.value.decode(columns["ids"])} if decode_again else {}
        )

    schema = f"{TOKENIZED_SCHEMA}, text string" if decode_again else TOKENIZED_SCHEMA
    return map_batches(select_texts(documents), encode, schema, batch_bytes=BATCH_BYTES)


def decode_pieces(encoded: DataFrame, model_path: str) -> DataFrame:
    """Decode each row to ``(doc_id, ids, text)``, matching the sentencepiece library's output.

    Null ids decode to an empty string, out-of-vocabulary ids map to the unknown piece, and each
    byte piece that is not part of a valid UTF-8 sequence becomes U+FFFD.
    """
    model_bc = encoded.sparkSession.sparkContext.broadcast(
        PieceModel(Path(model_path).read_bytes())
    )

    def decode(batch):
        ids = batch["ids"]
        return {
            "doc_id": batch["doc_id"],
            "ids": ids,
            "text": model_bc.value.decode(ids),
        }

    rows = encoded.selectExpr("bigint(doc_id) AS doc_id", "coalesce(ids, X'') AS ids")
    return map_batches(
        rows, decode, "doc_id long, ids binary, text string", sized_by="ids"
    )


def merge_symbols(word: str, costs: dict[str, float]) -> list[str]:
    """Apply all BPE merges and return the symbols. ``costs`` maps pieces to negated scores."""
    size, get_cost = len(word), costs.get
    # Symbols are indexed by start position; ``ends`` is 0 for one merged into its predecessor.
    ends = list(range(1, size + 1))
    previous = list(range(-1, size))
    heap = [
        (cost, start, start + 1, start + 2)
        for start in range(size - 1)
        if (cost := get_cost(word[start : start + 2])) is not None
    ]
    heapify(heap)
    while heap:
        _, start, middle, end = heappop(heap)
        if ends[start] != middle or ends[middle] != end:
            continue
        ends[start], ends[middle], previous[end] = end, 0, start
        if start and (cost := get_cost(word[previous[start] : end])) is not None:
            heappush(heap, (cost, previous[start], start, end))
        if end < size and (cost := get_cost(word[start : ends[end]])) is not None:
            heappush(heap, (cost, start, end, ends[end]))
    return [word[start:end] for start, end in enumerate(ends) if end]


class PieceModel:
    """A SentencePiece BPE model with byte fallback and no input normalization."""

    def __init__(self, serialized: bytes):
        model = ModelProto.FromString(serialized)
        _validate_model(model)
        spec = model.trainer_spec
        self.markers = [
            [token] if token >= 0 else [] for token in (spec.bos_id, spec.eos_id)
        ]
        self._serialized = serialized
        self._unknown_id = spec.unk_id
        self._prefix = " " if model.normalizer_spec.add_dummy_prefix else ""
        self._kinds = np.array([piece.type for piece in model.pieces], np.int8)
        self._ids = {}
        self._costs = {}
        self._byte_ids = {}
        self._surfaces = []
        for piece_id, piece in enumerate(model.pieces):
            if piece.type == _PIECE_TYPE.NORMAL:
                piece_text = piece.piece.replace(_SPACE_SYMBOL, " ")
                self._ids[piece_text], self._costs[piece_text] = piece_id, -piece.score
                surface = piece_text.encode()
            elif piece.type == _PIECE_TYPE.BYTE:
                surface = bytes([int(piece.piece.strip("<>"), 16)])
                self._byte_ids[surface[0]] = piece_id
            else:
                surface = (
                    spec.unk_surface.encode()
                    if piece.type == _PIECE_TYPE.UNKNOWN
                    else b""
                )
            self._surfaces.append(surface)

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode each text and return the token ids as a binary column."""
        unescaped = pc.replace_substring(texts, _SPACE_SYMBOL, " ")
        prefixes = pc.if_else(pc.equal(texts, ""), "", self._prefix)
        ids = self._cache.encode(pc.binary_join_element_wise(prefixes, unescaped, ""))
        _validate_against_library(self._text_library, texts[:1].to_pylist(), ids[:1])
        return ids

    def decode(self, rows: pa.Array) -> list[str]:
        """Decode each row of token ids to text."""
        ids, offsets = from_binary(rows, TOKEN_ID_DTYPE)
        return [self._to_text(ids[start:end]) for start, end in pairwise(offsets)]

    def _to_text(self, ids: np.ndarray) -> str:
        ids = np.where(ids < len(self._kinds), ids, self._unknown_id)
        non_control = np.flatnonzero(self._kinds[ids] != _PIECE_TYPE.CONTROL)
        if not len(non_control):
            return ""
        content, _ = from_binary(self._surface_column.take(ids))
        text = content.tobytes().decode(errors="replace")
        if _REPLACEMENT_CHAR in text or non_control[-1] - non_control[0] >= len(
            non_control
        ):
            # A control piece interrupts a UTF-8 sequence, and each invalid byte becomes one U+FFFD.
            runs = groupby((self._surfaces[piece_id] for piece_id in ids), bool)
            text = "".join(
                b"".join(run).decode(errors="surrogateescape") for _, run in runs
            )
            text = re.sub("[\udc80-\udcff]", _REPLACEMENT_CHAR, text)
        starts_with_normal_piece = (
            self._kinds[ids[non_control[0]]] == _PIECE_TYPE.NORMAL
        )
        return text.removeprefix(self._prefix) if starts_with_normal_piece else text

    def _encode_words(self, words: pa.Array) -> pa.Array:
        encoded_chunks = []
        for start in range(0, len(words), _WORDS_PER_CHECK):
            chunk = (
                words.slice(start, _WORDS_PER_CHECK)
                .to_numpy(zero_copy_only=False)
                .tolist()
            )
            encoded_chunks.append(pack_ids(map(self._encode_word, chunk)))
            _validate_against_library(self._word_library, chunk, encoded_chunks[-1])
        return pa.concat_arrays(encoded_chunks)

    def _encode_word(self, word: str) -> list[int]:
        ids = []
        for symbol in merge_symbols(word, self._costs):
            if symbol in self._ids:
                ids.append(self._ids[symbol])
            else:
                ids.extend(self._byte_ids[byte] for byte in symbol.encode())
        return ids

    @cached_property
    def _cache(self) -> WordCache:
        return WordCache(self._encode_words)

    @cached_property
    def _surface_column(self) -> pa.Array:
        return pa.array(self._surfaces, pa.binary())

    @cached_property
    def _text_library(self) -> SentencePieceProcessor:
        return SentencePieceProcessor(model_proto=self._serialized)

    @cached_property
    def _word_library(self) -> SentencePieceProcessor:
        model = ModelProto.FromString(self._serialized)
        model.normalizer_spec.add_dummy_prefix = False
        return SentencePieceProcessor(model_proto=model.SerializeToString())


def _validate_against_library(
    processor: SentencePieceProcessor, texts: Sequence[str], ids: pa.Array
) -> None:
    if pack_ids(processor.encode(texts, num_threads=1)) != ids:
        raise RuntimeError(
            "The merged pieces differ from those of the sentencepiece library."
        )


def _validate_model(model: ModelProto) -> None:
    trainer = model.trainer_spec
    normalizer = model.normalizer_spec
    cross_word_re = re.compile(
        rf"[^\s{_SPACE_SYMBOL}][\n{_SPACE_SYMBOL}]|[A-Za-z][{CLOSING_PUNCTUATION}]"
    )
    checks = {
        "is not of the merge type": trainer.model_type != TrainerSpec.BPE,
        "has no byte fallback": not trainer.byte_fallback,
        "rewrites its input or output": normalizer.precompiled_charsmap
        or normalizer.remove_extra_whitespaces
        or not normalizer.escape_whitespaces
        or model.denormalizer_spec.precompiled_charsmap,
        "has user-defined or unused pieces": any(
            piece.type in (_PIECE_TYPE.USER_DEFINED, _PIECE_TYPE.UNUSED)
            for piece in model.pieces
        ),
        "has pieces that reach across words": any(
            cross_word_re.search(piece.piece) for piece in model.pieces
        ),
    }
    for reason, failed in checks.items():
        if failed:
            raise ValueError(f"This SentencePiece model {reason}.")
