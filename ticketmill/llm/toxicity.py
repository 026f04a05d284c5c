"""A toxicity classifier: gradient-boosted trees over dense features, with isotonic calibration.

The feature lexicon combines a short list of English insults with toxic words and stems learned
from the labelled documents, so other languages need no word list.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml import Model
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticketmill.llm.ragged import run_starts
from ticketmill.llm.tasks import Columns, map_batches, stage, select_texts
from ticketmill.llm.toxicity_features import (
    EVIDENCE_TIERS,
    FEATURES,
    Lexicon,
    Vocabulary,
    extract_features,
)
from ticketmill.operators.joins import filter_by_keys
from ticketmill.scratch import materialize, coalesce_for_row_count

# Common English insults. They start in the "sure" evidence tier unless the labels contradict it.
INSULTS = """
    asshole bastard bitch cretin dumbass idiot imbecile jackass loser moron scum scumbag stupid
""".split()

# Folds are stratified by class. Fold 0 is held out for calibration; the rest train the trees.
_NUM_FOLDS = 5
# The fraction of a term's documents that must be toxic for it to enter the lexicon.
_MIN_PURITY = 0.75
_ROWS_PER_TRAINING_TASK = 10_000
# Calibration maps whole ranges to one value. Blending in the raw score preserves their ranking.
_RAW_SCORE_WEIGHT = 0.001


@dataclass(frozen=True)
class ToxicityModel:
    """A model fitted by ``train``. Its score is constant unless it was trained on both classes."""

    lexicon: Lexicon
    trees: Model | None
    calibration: Model | None
    base_rate: float

    def score(self, documents_df: DataFrame) -> DataFrame:
        """Return ``(doc_id, score)`` for every row: the probability that its text is toxic.

        An empty or null text is scored as having no words. Duplicate rows and rows with a null
        ``doc_id`` are scored like any other, and other columns are ignored.
        """
        texts_df = select_texts(documents_df, "0 AS fold", "0 AS toxic")
        if self.trees is None:
            return texts_df.select("doc_id", F.lit(self.base_rate).alias("score"))
        scored_df = _with_raw_score(
            self.trees, _assemble_vectors(_featurize(texts_df, self.lexicon))
        )
        return self.calibration.transform(scored_df).selectExpr(
            "doc_id", f"calibrated + {_RAW_SCORE_WEIGHT}D * (raw - calibrated) AS score"
        )


def train(
    documents_df: DataFrame,
    labels_df: DataFrame,
    max_rows: int = 20_000,
    max_bytes: int = 256 * 2**20,
    n_trees: int = 12,
    max_depth: int = 3,
) -> ToxicityModel:
    """Train a model on the documents that ``labels_df`` marks as ``toxic`` (1) or not (0).

    Whole labelled documents are sampled in id hash order, up to ``max_rows`` documents and
    ``max_bytes`` of text. This also bounds the size of the broadcast lexicon. Null labels and ids
    are ignored, a document with conflicting labels counts as toxic, and texts are deduplicated.

    Scores are always calibrated, on a held-out fifth of each class. If a class has only one example
    and so cannot be split, all examples are used for both training and calibration.
    """
    examples_df = _assign_stratified_folds(
        _sample_training_examples(documents_df, labels_df, max_rows, max_bytes)
    )
    class_counts = np.array(
        examples_df.selectExpr("count_if(toxic = 0)", "count_if(toxic = 1)").first()
    )
    base_rate = float((class_counts[1] + 0.1) / (class_counts.sum() + 1))
    lexicon = _fit_lexicon(examples_df, base_rate)
    inference_lexicon = Lexicon(lexicon.terms, lexicon.evidence[:, _NUM_FOLDS:])
    if not class_counts.all():
        return ToxicityModel(inference_lexicon, None, None, base_rate)

    # Repartition and sort deterministically so the trees do not depend on the input partitioning.
    n_partitions = math.ceil(class_counts.sum() / _ROWS_PER_TRAINING_TASK)
    features_df = materialize(_featurize(examples_df, lexicon))
    features_df = features_df.repartition(n_partitions, "doc_id").sortWithinPartitions(
        "doc_id"
    )
    features_df = _assemble_vectors(features_df.coalesce(n_partitions))
    classifier = GBTClassifier(
        labelCol="toxic",
        maxIter=n_trees,
        maxDepth=max_depth,
        stepSize=0.3,
        maxBins=64,
        seed=0,
    )
    train_filter, calibration_filter = (
        ("fold > 0", "fold = 0") if class_counts.min() > 1 else ("true", "true")
    )
    gbt_model = classifier.fit(features_df.filter(train_filter))
    isotonic = IsotonicRegression(
        featuresCol="raw", labelCol="toxic", predictionCol="calibrated"
    )
    calibration_model = isotonic.fit(
        _with_raw_score(gbt_model, features_df.filter(calibration_filter))
    )
    return ToxicityModel(inference_lexicon, gbt_model, calibration_model, base_rate)


def drop_toxic(
    documents_df: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Drop all rows of any ``doc_id`` that scores at least ``threshold``. Null ids are kept."""
    toxic_df = model.score(documents_df).filter(F.col("score") >= threshold)
    return filter_by_keys(documents_df, toxic_df.select("doc_id"), keep=False)


def _sample_training_examples(
    documents_df: DataFrame, labels_df: DataFrame, max_rows: int, max_bytes: int
) -> DataFrame:
    """Return ``(doc_id, text, toxic, digest)`` for the training sample, deduplicated by text."""
    sampled_labels_df = (
        labels_df.selectExpr(
            "bigint(doc_id) AS doc_id", "int(int(toxic) <> 0) AS toxic"
        )
        .dropna()
        .groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_rows)
    )
    deduplicated_df = (
        select_texts(documents_df)
        .join(F.broadcast(sampled_labels_df), "doc_id")
        .groupBy("text")
        .agg(F.min("doc_id").alias("doc_id"), F.max("toxic").alias("toxic"))
        .selectExpr("*", "xxhash64(text) AS digest", "octet_length(text) AS size")
    )
    examples_df = stage(coalesce_for_row_count(deduplicated_df, max_rows))
    sizes_by_hash = examples_df.groupBy(F.xxhash64("doc_id").alias("draw")).agg(
        F.sum("size").alias("size")
    )
    sizes_by_hash = sizes_by_hash.toArrow().sort_by("draw")
    over_limit_hashes = sizes_by_hash["draw"].to_numpy()[
        sizes_by_hash["size"].to_numpy().cumsum() > max_bytes
    ]
    return (
        examples_df.filter(F.xxhash64("doc_id") < int(over_limit_hashes[0]))
        if len(over_limit_hashes)
        else examples_df
    )


def _assign_stratified_folds(examples_df: DataFrame) -> DataFrame:
    """Add a ``fold`` column that splits each class evenly into five folds, in digest order."""
    digest_table = examples_df.select("toxic", "digest").toArrow().sort_by("digest")
    fold_exprs = []
    for label in 0, 1:
        digests = digest_table["digest"].to_numpy()[
            digest_table["toxic"].to_numpy() == label
        ]
        boundaries = [
            fold[0] for fold in np.array_split(digests, _NUM_FOLDS)[1:] if len(fold)
        ]
        fold_exprs.append(
            " + ".join(
                ["0", *(f"int(digest >= {boundary}L)" for boundary in boundaries)]
            )
        )
    return examples_df.selectExpr(
        "*", f"if(toxic = 0, {fold_exprs[0]}, {fold_exprs[1]}) AS fold"
    )


def _fit_lexicon(examples_df: DataFrame, base_rate: float) -> Lexicon:
    """Fit one out-of-fold lexicon variant per fold, plus a final variant on all folds."""
    counts_df = map_batches(
        examples_df, _count_terms, "term string, fold int, toxic long, seen long"
    )
    variants = range(_NUM_FOLDS + 1)
    totals_df = counts_df.groupBy("term").agg(
        *[
            F.expr(f"sum(if(fold = {variant}, 0, {name})) AS {name}{variant}")
            for variant in variants
            for name in ("toxic", "seen")
        ]
    )
    evidence_sql = ", ".join(
        _log_likelihood_ratio(f"toxic{n}", f"seen{n}", base_rate) for n in variants
    )
    learned_rows = (
        totals_df.select("*", F.col("term").isin(INSULTS).alias("insult"))
        .filter(f"toxic{_NUM_FOLDS} > 1 OR insult")
        .selectExpr("term", "insult", f"array({evidence_sql}) AS evidence")
        .filter("array_max(evidence) > 0 OR insult")
        .collect()
    )
    evidence_by_term = dict.fromkeys(INSULTS, [EVIDENCE_TIERS["sure"]] * len(variants))
    evidence_by_term.update((row.term, row.evidence) for row in learned_rows)
    return Lexicon(
        pa.array(list(evidence_by_term)),
        np.array(list(evidence_by_term.values()), np.float32),
    )


def _log_likelihood_ratio(toxic_col: str, total_col: str, base_rate: float) -> str:
    """Build SQL for a term's log-likelihood ratio against the base rate; 0 if its purity is low."""
    ratio_sql = " + ".join(
        f"if({count} = 0, 0, {count} * ln({count} / {total_col} / {rate}D))"
        for count, rate in (
            (toxic_col, base_rate),
            (f"({total_col} - {toxic_col})", 1 - base_rate),
        )
    )
    meets_min_purity = f"{toxic_col} >= {max(_MIN_PURITY, base_rate)}D * {total_col}"
    return f"if({meets_min_purity}, if(insult, {EVIDENCE_TIERS['sure']}D, 0) + if({toxic_col} > 1, {ratio_sql}, 0), 0)"


def _count_terms(batch: pa.RecordBatch) -> Columns:
    """Compute the batch's toxic and total document frequencies per term and fold."""
    vocab = Vocabulary(batch["text"])
    terms = pa.concat_arrays(vocab.terms()).dictionary_encode()
    term_ids_by_spelling = (
        terms.indices.to_numpy().astype(np.int64).reshape(-1, len(vocab.spellings) or 1)
    )
    pair_keys = _distinct(vocab.spelling_of_word * batch.num_rows + vocab.text_of_word)
    spelling_ids, text_indices = np.divmod(pair_keys, batch.num_rows)
    pair_keys = _distinct(
        (term_ids_by_spelling[:, spelling_ids] * batch.num_rows + text_indices).ravel()
    )
    term_ids, text_indices = np.divmod(pair_keys, batch.num_rows)
    folds = batch["fold"].to_numpy()[text_indices]
    group_keys, group_indices = np.unique(
        term_ids * _NUM_FOLDS + folds, return_inverse=True
    )
    return {
        "term": terms.dictionary.take(group_keys // _NUM_FOLDS),
        "fold": group_keys % _NUM_FOLDS,
        "toxic": np.bincount(group_indices, batch["toxic"].to_numpy()[text_indices]),
        "seen": np.bincount(group_indices),
    }


def _distinct(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    return values[run_starts(values)]


def _featurize(df: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Replace each text with its features, using the lexicon variant for its fold."""
    lexicon_bc = df.sparkSession.sparkContext.broadcast(lexicon)

    def featurize_batch(batch):
        passthrough_cols = {name: batch[name] for name in ("doc_id", "fold", "toxic")}
        return passthrough_cols | extract_features(
            batch["text"], lexicon_bc.value, batch["fold"].to_numpy()
        )

    feature_schema = ", ".join(f"{name} double" for name in FEATURES)
    return map_batches(
        df, featurize_batch, f"doc_id long, fold int, toxic int, {feature_schema}"
    )


def _assemble_vectors(features_df: DataFrame) -> DataFrame:
    feature_vector = array_to_vector(F.array(*FEATURES)).alias("features")
    return features_df.select("doc_id", "fold", "toxic", feature_vector)


def _with_raw_score(gbt_model: Model, features_df: DataFrame) -> DataFrame:
    raw_score = vector_to_array("probability")[1].alias("raw")
    return gbt_model.transform(features_df).select("doc_id", "toxic", raw_score)
