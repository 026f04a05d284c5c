"""Reorder documents for fill-in-the-middle (FIM) training.

Each text is split at two positions derived from a hash of its id. Splitting operates on the UTF-8
bytes of a whole batch, without decoding any text. A sparse index of multibyte characters converts
between byte and character offsets, whose difference is constant between two such characters.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import permutations, product
from typing import Literal

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from ticketmill.functions.quoting import Sql, literal
from ticketmill.llm.ragged import from_binary, lengths_to_offsets, to_binary
from ticketmill.llm.tasks import Columns, map_batches, select_texts

_FORMATS = ("plain", "psm", "spm")
_PLAIN, _PSM, _SPM = range(3)
_PREFIX, _MIDDLE, _SUFFIX = range(3)
# Segment order for each format.
_LAYOUTS = np.array(
    [
        (_PREFIX, _MIDDLE, _SUFFIX),
        (_PREFIX, _SUFFIX, _MIDDLE),
        (_SUFFIX, _PREFIX, _MIDDLE),
    ]
)
_SCHEMA = "doc_id long, n long, form string, prefix_chars long, middle_chars long, output string"


@dataclass(frozen=True)
class SentinelTokens:
    """Sentinel tokens that mark the start of the prefix, middle and suffix segments."""

    prefix: str = "<P>"
    middle: str = "<M>"
    suffix: str = "<S>"

    def __post_init__(self) -> None:
        # Nested or overlapping markers could combine with adjacent text to form a spurious marker.
        nested = any(marker in other for marker, other in permutations(self, 2))
        overlapping = any(
            other.startswith(marker[start:])
            for marker, other in product(self, repeat=2)
            for start in range(1, len(marker))
        )
        if nested or overlapping:
            raise ValueError(
                "No marker may contain another, or end as a marker begins."
            )

    def __iter__(self) -> Iterator[str]:
        return iter((self.prefix, self.middle, self.suffix))


class MultibyteIndex:
    """An index of multibyte character positions and their extra byte counts in valid UTF-8."""

    def __init__(self, content: np.ndarray):
        self._bytes = np.flatnonzero(content >= 0xC0)
        lead_bytes = content[self._bytes]
        self._excess_before = lengths_to_offsets(
            1 + (lead_bytes >= 0xE0) + (lead_bytes >= 0xF0)
        )
        self._characters = self._bytes - self._excess_before[:-1]

    def __len__(self) -> int:
        return len(self._bytes)

    def to_characters(self, byte_offsets: np.ndarray) -> np.ndarray:
        """Convert byte offsets, which must lie on code point boundaries, to code point offsets."""
        return (
            byte_offsets
            - self._excess_before[np.searchsorted(self._bytes, byte_offsets)]
        )

    def to_bytes(self, char_offsets: np.ndarray) -> np.ndarray:
        """Convert code point offsets to byte offsets."""
        return (
            char_offsets
            + self._excess_before[np.searchsorted(self._characters, char_offsets)]
        )


def fill_in_middle(
    documents: DataFrame,
    percent: int = 50,
    suffix_first_percent: int = 80,
    unit: Literal["words", "characters"] = "words",
    seed: int = 42,
    markers: SentinelTokens = SentinelTokens(),
) -> DataFrame:
    """Map each ``(doc_id, text)`` to ``(doc_id, n, form, prefix_chars, middle_chars, output)``.

    About ``percent`` percent of texts are split at two boundaries of their ``n`` units. A word
    includes its leading whitespace, and trailing whitespace is a separate unit. ``form`` gives the
    order of the marked segments in ``output``: ``spm`` for about ``suffix_first_percent`` percent of
    split texts and ``psm`` for the rest. Split points that coincide or fall at either end of the
    text produce an empty segment.

    The remaining texts are ``plain``: unchanged, with null segment lengths. Texts that contain a
    marker are always ``plain``, as are empty and null texts, whose output is empty. Texts are never
    truncated. Sampling depends only on ``seed`` and the id, so duplicate rows give identical output
    and all null ids share the same random values. Other columns are ignored, and an empty input
    returns no rows.
    """
    if unit not in ("words", "characters"):
        raise ValueError(f"Expected the unit 'words' or 'characters', got {unit!r}.")
    digest_expr = (
        f"sha2(concat_ws('', '{seed}:', string(bigint(doc_id))), 256) AS digest"
    )
    split_hash_a, split_hash_b, sample_hash, format_hash = (
        f"bigint(conv(substr(digest, {8 * i + 1}, 8), 16, 10))" for i in range(4)
    )
    has_marker = " OR ".join(f"contains(text, {literal(marker)})" for marker in markers)
    format_expr = f"""CASE WHEN {sample_hash} % 100 >= {percent} OR text = '' OR {has_marker} THEN {_PLAIN}
        WHEN {format_hash} % 100 < {suffix_first_percent} THEN {_SPM} ELSE {_PSM} END"""
    prepared_df = select_texts(documents, digest_expr).selectExpr(
        "doc_id",
        "text",
        f"{split_hash_a} AS one",
        f"{split_hash_b} AS other",
        f"{format_expr} AS form",
    )
    return map_batches(
        prepared_df, partial(_reorder, unit=unit, markers=markers), _SCHEMA
    )


def restore_text(
    output: Sql = "output",
    form: Sql = "form",
    markers: SentinelTokens = SentinelTokens(),
) -> Sql:
    """Build SQL that recovers the text passed to ``fill_in_middle`` from its output and form."""
    prefix, middle, suffix = map(literal, markers)

    def extract_between(start_marker: Sql, end_marker: Sql) -> Sql:
        return f"substring_index(substring_index({output}, {end_marker}, 1), {start_marker}, -1)"

    middle_text = f"substring_index({output}, {middle}, -1)"
    return f"""CASE {form}
        WHEN 'psm' THEN concat({extract_between(prefix, suffix)}, {middle_text}, {extract_between(suffix, middle)})
        WHEN 'spm' THEN concat({extract_between(prefix, middle)}, {middle_text}, {extract_between(suffix, prefix)})
        ELSE {output} END"""


def _reorder(batch: pa.RecordBatch, unit: str, markers: SentinelTokens) -> Columns:
    content, offsets = from_binary(batch["text"])
    index = MultibyteIndex(content)
    formats = batch["form"].to_numpy()
    if unit == "words":
        boundaries = _word_boundaries(content, offsets)
        unit_offsets = np.searchsorted(boundaries, offsets)
        to_bytes = boundaries.take
    else:
        unit_offsets = index.to_characters(offsets)
        to_bytes = index.to_bytes
    unit_counts = np.diff(unit_offsets)
    split_points = np.column_stack([batch["one"], batch["other"]]) % (
        unit_counts[:, None] + 1
    )
    # One row per text, holding the starting byte offsets of its three segments.
    starts = np.column_stack(
        [offsets[:-1], to_bytes(unit_offsets[:-1, None] + np.sort(split_points))]
    )

    segments = to_binary(content, np.append(starts, len(content)))
    sentinels = pa.array([*markers, ""], pa.binary())
    is_plain, output_parts = formats == _PLAIN, []
    for segment_ids in _LAYOUTS[formats].T:
        output_parts.append(
            sentinels.take(np.where(is_plain, len(sentinels) - 1, segment_ids))
        )
        output_parts.append(segments.take(3 * np.arange(len(formats)) + segment_ids))
    prefix_chars, middle_chars = np.diff(index.to_characters(starts)).T
    return {
        "doc_id": batch["doc_id"],
        "n": unit_counts,
        "form": pa.array(_FORMATS).take(formats),
        "prefix_chars": pa.array(prefix_chars, mask=is_plain),
        "middle_chars": pa.array(middle_chars, mask=is_plain),
        "output": pc.binary_join_element_wise(*output_parts, b""),
    }


def _word_boundaries(content: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the sorted byte offsets at which a word ends or a text starts or ends."""
    is_whitespace = (content == 0x20) | ((content >= 0x09) & (content <= 0x0D))
    is_boundary = np.zeros(len(content) + 1, bool)
    is_boundary[1:-1] = is_whitespace[1:] & ~is_whitespace[:-1]
    is_boundary[offsets] = True
    return np.flatnonzero(is_boundary)
