"""Exact substring deduplication across documents using sharded FM-indexes.

Querying every shard with every document would be quadratic in corpus size, so shards are
partitioned by content. Each sliding window of words has an anchor (its minimizer): the minimum hash
of its word n-grams. Identical windows have identical anchors, and consecutive windows with the same
anchor form a passage. Passages whose anchor occurs in multiple documents are routed to one shard,
which indexes them and queries each against the index. Words are duplicates wherever the matching
statistics against earlier documents reach the window length.

Hashes are used only for partitioning. Matching compares the actual words.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticketmill.functions.quoting import literal, quoted
from ticketmill.llm.fm_index import FMIndex
from ticketmill.llm.ragged import lengths_to_offsets, concat_ranges, row_indices
from ticketmill.llm.tasks import (
    Columns,
    map_batches,
    map_groups,
    get_parallelism,
    stage,
    select_texts,
)
from ticketmill.llm.words import SEPARATORS, hash_words, split_words
from ticketmill.operators.joins import filter_by_keys, salted_join

_WORDS_EXPR = f"regexp_extract_all(text, {literal(f'[^{SEPARATORS}]+')}, 0)"
_WORD_AND_SPACE = literal(f"[^{SEPARATORS}]+[{SEPARATORS}]*")
_VERSION_EXPR = "xxhash64(text) AS version"
# Tables joined on this key grow with the corpus. Shuffle hash joins avoid sorting the text.
_ROW_KEY = ["doc_id", "version"]
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def find_repeated_spans(
    documents: DataFrame,
    window: int = 50,
    shard_words: int = 800_000,
    crowd: int = 4096,
) -> DataFrame:
    """Return ``(doc_id, version, spans)`` for each document that duplicates part of an earlier one.

    A word is a duplicate if it lies in a run of ``window`` words that also occurs in a document
    with a smaller ``doc_id``. ``spans`` holds sorted, disjoint ``(first, end)`` ranges of word
    indices. Duplicates within a ``doc_id`` are ignored. Rows with the same id are distinguished by
    ``version``, a hash of the text. Rows with a null id or a short, empty or null text are excluded
    from matching. Other columns are ignored.

    Each shard indexes about ``shard_words`` words, and identical passages are indexed once. To
    limit skew, an anchor with more than ``crowd`` distinct passages is treated as a hot key: its
    windows are distributed individually across all shards.
    """
    rows = select_texts(documents.filter("doc_id IS NOT NULL"), _VERSION_EXPR)
    occurrences = stage(
        _extract_passages(rows, _find_candidate_passages(rows, window, crowd))
    )
    total_words = occurrences.agg(F.sum("n_words")).first()[0] or 0
    n_shards = max(get_parallelism(rows), math.ceil(total_words / shard_words))
    passages = (
        occurrences.groupBy("route", "digest", "passage")
        .agg(F.min("doc_id").alias("first_doc"), F.max("doc_id").alias("last_doc"))
        .withColumn("shard", F.expr(f"pmod(xxhash64(route), {n_shards})"))
    )
    matches = map_groups(
        passages,
        ["shard"],
        lambda shard: _match_shard(shard, window),
        "digest binary, first_doc long, in_first_doc boolean, first int, end int",
    )
    locations = occurrences.select("doc_id", "version", "start", "digest")
    spans = (
        salted_join(locations, matches, ["digest"], "doc_id")
        .filter("in_first_doc = (doc_id = first_doc)")
        .selectExpr("doc_id", "version", "start + first AS first", "start + end AS end")
    )
    return stage(_merge_spans(spans))


def remove_spans(documents: DataFrame, spans: DataFrame) -> DataFrame:
    """Remove ``spans`` from each text and return ``(document, kept_text, n_removed)`` per row.

    ``document`` is the input row as a struct. Texts without spans are unchanged. In the others,
    each remaining word keeps its trailing whitespace.
    """
    rows = documents.select(
        F.struct(*[F.col(quoted(name)) for name in documents.columns]).alias(
            "document"
        ),
        "doc_id",
        F.expr(_VERSION_EXPR),
    )
    text_expr = f"""transform(array(regexp_extract_all(document.text, {_WORD_AND_SPACE}, 0)), words ->
        array_join(flatten(zip_with(
            array_prepend(spans.end, 0), array_append(spans.first, size(words)),
            (first, end) -> slice(words, first + 1, end - first))), ''))[0]"""
    return rows.join(spans.hint("shuffle_hash"), _ROW_KEY, "left").selectExpr(
        "document",
        f"if(spans IS NULL, document.text, {text_expr}) AS kept_text",
        "coalesce(aggregate(spans, 0L, (n, span) -> n + span.end - span.first), 0) AS n_removed",
    )


def remove_repeats(documents: DataFrame, window: int = 50) -> DataFrame:
    """Remove the spans found by ``find_repeated_spans``, dropping documents that become empty."""
    deduped = remove_spans(documents, find_repeated_spans(documents, window))
    columns = [
        "kept_text AS text" if name == "text" else f"document.{quoted(name)}"
        for name in documents.columns
    ]
    # Filter inside the projection to compute the text once; a pushed-down filter would repeat it.
    predicate = "row -> n_removed = 0 OR row.text <> ''"
    return deduped.selectExpr(
        f"inline(filter(array(struct({', '.join(columns)})), {predicate}))"
    )


def _find_candidate_passages(rows: DataFrame, window: int, crowd: int) -> DataFrame:
    """Locate each document's passages whose anchor also occurs in another document."""
    schema = (
        "doc_id long, version long, start int, n_words int, anchor long, draw float"
    )
    locations = stage(
        map_batches(rows, lambda batch: _locate_passages(batch, window), schema)
    )
    locations = locations.withColumn("salt", F.expr("int(pmod(xxhash64(doc_id), 64))"))
    # Estimate cardinality from ``draw``, a passage hash scaled to [0, 1]: identical passages get
    # the same value, and n distinct ones span about 1 - 2 / n of the range.
    anchors = stage(
        locations.groupBy("anchor")
        .agg(
            F.expr("min(doc_id) < max(doc_id) AS shared"),
            F.expr(f"max(draw) - min(draw) > {1 - 2 / crowd} AS crowded"),
            F.expr("bit_or(shiftleft(1L, salt)) AS salts"),
        )
        .filter("shared")
        .selectExpr("anchor", "crowded", "salts", "explode(sequence(0, 63)) AS salt")
        .filter("bit_get(salts, salt) = 1")
        .drop("salts")
    )
    starts_expr = (
        f"explode(sequence(start, if(crowded, start + n_words - {window}, start)))"
    )
    location_expr = f"""struct(start, if(crowded, {window}, n_words) AS n_words,
        if(crowded, NULL, anchor) AS anchor)"""
    return stage(
        locations.join(anchors, ["anchor", "salt"])
        .withColumn("start", F.expr(starts_expr))
        .groupBy("doc_id", "version")
        .agg(F.expr(f"collect_set({location_expr}) AS places"))
    )


def _locate_passages(batch: pa.RecordBatch, window: int) -> Columns:
    """Split each text into passages: runs of at most ``window`` windows with the same anchor."""
    words, offsets = split_words(batch["text"])
    hashes = hash_words(words)
    ngram_size = math.ceil(window / 4)
    ngram_hashes = _rolling_reduce(hashes, ngram_size, _combine_hashes)
    anchors = _rolling_reduce(ngram_hashes, window - ngram_size + 1, np.minimum)

    n_windows = (np.diff(offsets) - window + 1).clip(0)
    positions = concat_ranges(offsets[:-1], n_windows)
    anchors = anchors[positions]
    is_run_start = np.ones(len(positions), bool)
    is_run_start[1:] = anchors[1:] != anchors[:-1]
    is_run_start[lengths_to_offsets(n_windows)[:-1][n_windows > 0]] = True
    (runs,) = is_run_start.nonzero()
    n_passages = -(-np.diff(runs, append=len(positions)) // window)
    start_idx = np.repeat(runs, n_passages) + window * concat_ranges(
        np.zeros_like(runs), n_passages
    )

    starts = positions[start_idx]
    n_words = np.diff(start_idx, append=len(positions)) + window - 1
    rows = np.searchsorted(offsets, starts, "right") - 1
    hash_sums = np.concatenate([np.zeros(1, np.uint64), hashes.cumsum()])
    return {
        "doc_id": batch["doc_id"].take(rows),
        "version": batch["version"].take(rows),
        "start": starts - offsets[rows],
        "n_words": n_words,
        "anchor": anchors[start_idx].view(np.int64),
        "draw": ((hash_sums[starts + n_words] - hash_sums[starts]) / 2**64).astype(
            np.float32
        ),
    }


def _rolling_reduce(values: np.ndarray, width: int, combine) -> np.ndarray:
    """Reduce each sliding window of ``width`` values by doubling; combined halves may overlap."""
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = combine(values[:-step], values[step:])
        covered = covered + step
    return values


def _combine_hashes(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    return (first ^ first >> np.uint64(29)) * _HASH_MULTIPLIER + second


def _extract_passages(rows: DataFrame, locations: DataFrame) -> DataFrame:
    """Extract the passage at each location. Windows with a null anchor are routed by text hash."""
    passages_expr = f"""transform(array({_WORDS_EXPR}), words -> transform(places, place ->
        struct(place, array_join(slice(words, place.start + 1, place.n_words), ' ') AS passage)))"""
    return (
        filter_by_keys(rows, locations.select("doc_id"))
        .join(locations.hint("shuffle_hash"), _ROW_KEY)
        .selectExpr(
            "doc_id", "version", f"inline({passages_expr}[0]) AS (place, passage)"
        )
        .selectExpr(
            "doc_id",
            "version",
            "place.start",
            "place.n_words",
            "coalesce(place.anchor, xxhash64(passage)) AS route",
            "unhex(sha2(passage, 256)) AS digest",
            "passage",
        )
    )


def _match_shard(shard: pa.RecordBatch, window: int) -> Columns:
    """Find each passage's duplicate ranges, separately for its first document and later ones."""
    words, offsets = split_words(shard["passage"])
    words = words.dictionary_encode()
    symbols = words.indices.to_numpy()
    first_docs = shard["first_doc"].to_numpy()
    last_docs = shard["last_doc"].to_numpy()
    index = FMIndex(symbols, offsets, first_docs, len(words.dictionary))

    (multi_doc,) = (first_docs < last_docs).nonzero()
    query_rows = np.concatenate([np.arange(shard.num_rows), multi_doc])
    lengths = np.diff(offsets)[query_rows]
    bounds = lengths_to_offsets(lengths)
    cutoffs = np.concatenate([first_docs, last_docs[multi_doc]])
    match_lens = index.matching_statistics(
        symbols[concat_ranges(offsets[query_rows], lengths)], bounds, cutoffs
    )

    # Skip a match that is one word shorter than the previous one, since it is only a suffix of it.
    (starts,) = (
        (match_lens >= window) & (np.diff(match_lens, prepend=0) != -1)
    ).nonzero()
    query_ids = row_indices(lengths)[starts]
    return {
        "digest": shard["digest"].take(query_rows[query_ids]),
        "first_doc": first_docs[query_rows[query_ids]],
        "in_first_doc": query_ids < shard.num_rows,
        "first": starts - bounds[query_ids],
        "end": starts - bounds[query_ids] + match_lens[starts],
    }


def _merge_spans(spans: DataFrame) -> DataFrame:
    """Merge overlapping and adjacent spans, returning one row per document."""
    window_spec = "PARTITION BY doc_id, version ORDER BY first, end"
    prev_max_end = f"max(end) OVER ({window_spec} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    return (
        spans.distinct()
        .selectExpr("*", f"first > {prev_max_end} AS after_gap")
        .selectExpr("*", f"count_if(after_gap) OVER ({window_spec}) AS stretch")
        .groupBy("doc_id", "version", "stretch")
        .agg(F.expr("struct(min(first) AS first, max(end) AS end) AS span"))
        .groupBy("doc_id", "version")
        .agg(F.expr("sort_array(collect_list(span)) AS spans"))
    )
