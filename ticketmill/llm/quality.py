"""Perplexity-based quality filtering with a language model trained on trusted text."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticketmill.llm import kneser_ney
from ticketmill.llm.kneser_ney import CACHED_BYTES, TEXT_BYTES_EXPR
from ticketmill.llm.ragged import lengths_to_offsets, row_indices
from ticketmill.llm.sparse_counts import ngram_keys
from ticketmill.llm.tasks import Columns, map_batches, stage, stage_in_small_batches
from ticketmill.llm.words import mix64
from ticketmill.operators.joins import filter_by_keys, salted_join
from ticketmill.scratch import materialize

# A trigram that recurs within this many words counts as repetition.
LOOP_WINDOW_WORDS = 32
# At this length, sampling noise in perplexity is about as large as the variation between texts.
SHORT_TEXT_TOKENS = 30
# With at least this many unrelated texts, a language's quartiles are used without shrinkage.
MIN_TEXTS_PER_LANGUAGE = 50

_FEATURE_SCHEMA = (
    "doc_id long, lang string, has_words boolean, looping double, family long"
)


def evaluate_quality(
    documents: DataFrame,
    trusted: DataFrame,
    iqr_factor: float = 2.0,
    max_repetition: float = 0.5,
) -> DataFrame:
    """Compute quality metrics and a ``keep`` flag for each ``(doc_id, text, lang)`` row.

    Returns ``(doc_id, lang, n_tokens, perplexity, threshold, looping, implausible, loops, keep)``.

    Perplexity comes from a trigram model trained on the deduplicated ``trusted`` texts. To avoid
    leakage, they are split into ten folds, and each document is scored with the fold that its text
    maps to held out. A document is ``implausible`` if its perplexity is strictly above its
    language's ``threshold``: ``iqr_factor`` interquartile ranges (IQR) above the upper quartile, on
    a log scale. Unlike a fixed percentile cutoff, this rejects almost nothing in a clean corpus.
    The margin is wider for short texts, whose perplexity has higher variance.

    Quartiles are computed over all documents, but each cluster of exact and near duplicates counts
    once, at its maximum perplexity. Clusters are keyed by the MinHash of their five-word shingles.
    For a language with fewer than ``MIN_TEXTS_PER_LANGUAGE`` clusters, the upper quartile and IQR
    are shrunk toward corpus-wide values, so a few junk texts cannot set their own threshold. A null
    language is treated as a separate language.

    Repetitive text can have normal perplexity, so it is checked separately: ``loops`` is true if
    the fraction of trigrams that repeat a recent one exceeds ``max_repetition``. A document is kept
    if it has words and neither flag is set, so empty and null texts are rejected. Rows with a
    duplicate or null ``doc_id`` are all returned and share one perplexity per id.
    """
    scores = kneser_ney.train(_deduplicate_texts(trusted)).perplexity(
        documents, held_out=True
    )
    texts = documents.selectExpr(
        "bigint(doc_id) AS doc_id", TEXT_BYTES_EXPR, "string(lang) AS lang"
    )
    features = map_batches(
        texts, _extract_features, _FEATURE_SCHEMA, batch_bytes=CACHED_BYTES
    )
    # Wrap the join keys in structs to make the joins null-safe.
    rows = features.selectExpr(
        "*", "struct(doc_id) AS document", "struct(lang) AS language"
    )
    keyed_scores = scores.selectExpr(
        "struct(doc_id) AS document", "n_tokens", "perplexity"
    )
    scored = stage_in_small_batches(
        rows.join(keyed_scores, "document").drop("document")
    )

    margin = f"{iqr_factor} * spread * sqrt(1 + {SHORT_TEXT_TOKENS} / n_tokens)"
    with_stats = salted_join(
        scored, _perplexity_quartiles(scored), ["language"], "doc_id", "left"
    )
    return with_stats.selectExpr("*", f"exp(upper + {margin}) AS threshold").selectExpr(
        "doc_id",
        "lang",
        "n_tokens",
        "perplexity",
        "threshold",
        "looping",
        "perplexity > threshold AS implausible",
        f"looping > {max_repetition} AS loops",
        f"has_words AND perplexity <= threshold AND looping <= {max_repetition} AS keep",
    )


def drop_low_quality(
    documents: DataFrame,
    trusted: DataFrame,
    iqr_factor: float = 2.0,
    max_repetition: float = 0.5,
) -> DataFrame:
    """Drop the documents that ``evaluate_quality`` rejects. Rows with a null id are kept."""
    rejected = evaluate_quality(documents, trusted, iqr_factor, max_repetition).filter(
        "NOT keep"
    )
    return filter_by_keys(documents, rejected.select("doc_id"), keep=False)


def _deduplicate_texts(documents: DataFrame) -> DataFrame:
    """Deduplicate texts, shuffling only those whose hash occurs more than once."""
    texts = documents.selectExpr(TEXT_BYTES_EXPR).selectExpr(
        "text", "xxhash64(text) AS digest"
    )
    dup_hashes = materialize(
        texts.groupBy("digest").count().filter("count > 1").select("digest")
    )
    deduplicated = stage(filter_by_keys(texts, dup_hashes).distinct())
    return filter_by_keys(texts, dup_hashes, keep=False).union(deduplicated)


def _extract_features(batch: pa.RecordBatch) -> Columns:
    trigrams, sizes = kneser_ney.extract_trigrams(batch["text"])
    keys = ngram_keys(trigrams)
    starts = lengths_to_offsets(sizes)[:-1]
    per_doc_keys = keys + row_indices(sizes).view(np.uint64)
    is_repeat = np.zeros(len(keys), bool)
    for lag in range(1, LOOP_WINDOW_WORDS + 1):
        is_repeat[lag:] |= per_doc_keys[lag:] == per_doc_keys[:-lag]
    shingles = mix64(keys + 3 * np.roll(keys, 2) * (trigrams[1] != kneser_ney.BEGIN))
    return {
        "doc_id": batch["doc_id"],
        "lang": batch["lang"],
        "has_words": sizes > 1,
        "looping": np.add.reduceat(is_repeat, starts, dtype=np.int64) / sizes,
        "family": np.minimum.reduceat(shingles, starts).view(np.int64),
    }


def _perplexity_quartiles(scored: DataFrame) -> DataFrame:
    """Compute the ``upper`` quartile and IQR (``spread``) of log perplexity per language."""
    # Bins of 0.001 limit each language to a few thousand values, regardless of document count.
    binned_log_perplexity = F.expr("ceil(ln(max(perplexity)) * 1000) / 1000 AS level")
    clusters = scored.groupBy("language", "family").agg(binned_log_perplexity)
    histogram = materialize(clusters.groupBy("language", "level").count())
    quartiles = F.expr("percentile(level, array(0.25, 0.75), count) AS quartiles")
    language_stats = (
        histogram.groupBy("language")
        .agg(quartiles, F.expr("sum(count) AS texts"))
        .selectExpr(
            "*", "quartiles[1] AS upper", "quartiles[1] - quartiles[0] AS spread"
        )
    )
    # Use the weighted median IQR, since a pooled IQR would include between-language variation.
    priors = {
        "upper": histogram.selectExpr("percentile(level, 0.75, count)").first()[0],
        "spread": language_stats.selectExpr("percentile(spread, 0.5, texts)").first()[
            0
        ],
    }
    weight = f"least(1, pow(texts / {MIN_TEXTS_PER_LANGUAGE}, 2))"
    smoothed = [
        f"{weight} * {c} + (1 - {weight}) * {priors[c] or 0}D AS {c}" for c in priors
    ]
    return language_stats.selectExpr("language", *smoothed)
