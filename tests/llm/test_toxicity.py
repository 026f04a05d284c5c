"""Test toxicity features against hand-computed values, and holdout accuracy. Insults are synthetic."""

import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from tests.comparing import collect_sorted_rows
from tests.llm.corpus import (
    make_edge_case_rows,
    generate_text,
    read_sample_labels,
    create_documents_df,
    with_conflicting_columns,
    words_of,
)
from ticketmill.llm import toxicity
from ticketmill.llm.queries import HOLDOUT_PREDICATE, toxicity_scores
from ticketmill.llm.toxicity_features import FEATURES, Lexicon, extract_features
from ticketmill.sources.datasets import read_table
from ticketmill.sources.tables import Table

LABEL_SCHEMA = "doc_id long, toxic int"


def reference_words(text):
    """Yield each ASCII word with its punctuation-stripped form, obfuscation flag and lexicon terms."""
    for word in words_of(text):
        stripped = word.strip("!,.*")
        normalized = stripped.lower()
        if is_obfuscated := bool(
            re.search(r"[a-z][013457@$]|[013457@$][a-z]|[a-z][*._]+[a-z]", normalized)
        ):
            normalized = normalized.translate(
                str.maketrans("013457@$", "oieastas", "._")
            )
        yield word, stripped, is_obfuscated, [
            normalized,
            *(f"{normalized[:n]} " for n in (4, 5, 7)),
        ]


def reference_features(text, evidence):
    words, features = list(reference_words(text)), []
    word_scores = [evidence.get(terms[0], 0) for *_, terms in words]
    stem_scores = [
        max(evidence.get(stem, 0) for stem in terms[1:]) for *_, terms in words
    ]
    num_words = len(words) or 1
    for scores in word_scores, stem_scores:
        features += [
            sum(value >= threshold for value in scores) / num_words
            for threshold in (4, 8, 16)
        ]
        features.append(max(scores, default=0))
    second_person_positions = [
        n for n, (*_, terms) in enumerate(words) if terms[0] in ("you", "your", "du")
    ]
    toxic_positions = [
        n for n, pair in enumerate(zip(word_scores, stem_scores)) if max(pair) >= 8
    ]
    return features + [
        len(second_person_positions) / num_words,
        max(
            (
                1 / max(1, abs(n - m))
                for n in second_person_positions
                for m in toxic_positions
            ),
            default=0,
        ),
        sum(stripped.isupper() and len(stripped) > 1 for _, stripped, *_ in words)
        / num_words,
        sum(stripped != word for word, stripped, *_ in words) / num_words,
        sum("!" in word for word, *_ in words) / num_words,
        sum(is_obfuscated for _, _, is_obfuscated, _ in words) / num_words,
        math.log1p(len(words)),
    ]


def reference_isotonic_fit(pairs):
    """Return the fitted value for each raw score using the pool adjacent violators algorithm."""
    labels_by_score, pools = defaultdict(list), []
    for score, label in sorted(pairs):
        labels_by_score[score].append(label)
    for score, labels in labels_by_score.items():
        scores = [score]
        while pools and np.mean(pools[-1][1]) > np.mean(labels):
            scores, labels = (
                previous + current
                for previous, current in zip(pools.pop(), (scores, labels))
            )
        pools.append((scores, labels))
    return {score: np.mean(labels) for scores, labels in pools for score in scores}


def test_features_match_per_word_reference():
    evidence = {"idiot": 20.0, "dolt": 9.0, "zorg ": 5.0, "zorglin ": 17.0}
    vocabulary = "you YOUR, du idiot 1d.10t!! Dolt. zorgs ZORGLING! d*lt fine day I ... 42".split()
    rng = random.Random(4)
    texts = [" ".join(rng.choices(vocabulary, k=rng.randint(0, 9))) for _ in range(300)]
    lexicon = Lexicon(
        pa.array(evidence), np.array([[value] for value in evidence.values()])
    )
    features = extract_features(pa.array(texts), lexicon, np.zeros(len(texts), int))
    expected = np.array([reference_features(text, evidence) for text in texts])
    assert np.column_stack([features[name] for name in FEATURES]) == pytest.approx(
        expected
    )


def test_lexicon_and_calibration_match_reference(spark):
    rows = [(n, generate_text(n, 12) + " zorgul" * (n % 4 == 0)) for n in range(300)]
    label_by_id = {n: int((n % 4 == 0) != (n % 11 == 0)) for n, _ in rows}
    documents = create_documents_df(spark, rows)
    labels = spark.createDataFrame(label_by_id.items(), LABEL_SCHEMA)
    model = toxicity.train(documents, labels)

    term_labels = [
        (t, label_by_id[n])
        for n, text in rows
        for t in {t for w in reference_words(text) for t in w[3]}
    ]
    counts = Counter(term_labels)
    expected = dict.fromkeys(toxicity.INSULTS, 16)
    for term, doc_freq in Counter(term for term, _ in term_labels).items():
        if counts[term, 1] >= max(2, 0.75 * doc_freq):
            counts_and_priors = zip(
                (counts[term, 1], counts[term, 0]),
                (model.base_rate, 1 - model.base_rate),
            )
            expected[term] = sum(
                n * math.log(n / doc_freq / prior)
                for n, prior in counts_and_priors
                if n
            )
    learned = zip(model.lexicon.terms.to_pylist(), model.lexicon.evidence[:, 0])
    assert {term: value for term, value in learned if value} == pytest.approx(
        expected, rel=1e-5
    )

    examples = toxicity._assign_stratified_folds(
        toxicity._sample_training_examples(documents, labels, 300, 2**20)
    )
    per_fold_lexicon = toxicity._fit_lexicon(examples, model.base_rate)
    features_df = toxicity._assemble_vectors(
        toxicity._featurize(examples.where("fold = 0"), per_fold_lexicon)
    )
    scored = model.calibration.transform(
        toxicity._with_raw_score(model.trees, features_df)
    ).collect()
    assert Counter(row.toxic for row in scored) == {0: 43, 1: 18}
    fitted = reference_isotonic_fit([(row.raw, row.toxic) for row in scored])
    assert [row.calibrated for row in scored] == pytest.approx(
        [fitted[row.raw] for row in scored]
    )


@pytest.mark.parametrize("toxic", [1, 2])
def test_calibrates_with_very_few_examples(spark, toxic):
    documents = create_documents_df(
        spark,
        [(n, generate_text(n, 9) + " idiot" * (n < toxic)) for n in range(toxic + 2)],
    )
    model = toxicity.train(
        documents, documents.selectExpr("doc_id", f"doc_id < {toxic} AS toxic")
    )
    assert set(model.calibration.predictions) == {0, 1}


def test_features_match_hand_computed_values():
    lexicon = Lexicon(pa.array(["idiot", "zorg "]), np.array([[20.0, 0], [5, 0]]))
    texts = pa.array(["YOU total 1d.10t!! Zorgling", "", "idiot", "you", "idiot"])
    features = extract_features(texts, lexicon, np.array([0, 0, 0, 0, 1]))
    assert {name: values[0] for name, values in features.items() if values[0]} == {
        **{f"word_{tier}_density": 0.25 for tier in ("weak", "likely", "sure")},
        "word_strongest": 20,
        "stem_weak_density": 0.25,
        "stem_strongest": 5,
        "second_person_rate": 0.25,
        "second_person_proximity": 0.5,
        **{
            f"{n}_rate": 0.25
            for n in ("capitals", "punctuation", "exclamation", "obfuscation")
        },
        "log_words": np.log1p(4),
    }
    assert [features[name][1] for name in FEATURES] == [0] * len(FEATURES)
    assert features["second_person_proximity"][2] == 0
    assert features["word_strongest"][2:].tolist() == [20, 0, 0]


def test_learns_unknown_insults_and_scores_edge_case_rows(
    spark, odd_documents, no_documents
):
    def make_text(n):
        insult = f" zorgul{'abcdefg'[n % 7]} " if n % 4 == 0 else " "
        return generate_text(n, 20 + n % 50) + insult + generate_text(-n, 30)

    rows = [*make_edge_case_rows(), *((n, make_text(n)) for n in range(100, 500))]
    labels = [(n, int(n % 4 == 0)) for n in range(100, 500)]
    labels += [
        (0, 0),
        (1, 0),
        (50, 0),
        (-7, 0),
        (-7, 0),
        (100, 0),
        (None, 1),
        (4, None),
    ]
    model = toxicity.train(
        with_conflicting_columns(create_documents_df(spark, rows)),
        spark.createDataFrame(labels, LABEL_SCHEMA),
    )

    toxic_suffix_text = generate_text(3, 30_000) + " zorgulb" * 600
    unseen_rows = [
        (1, generate_text(1, 40) + " Z0RGULA!"),
        (2, generate_text(2, 40)),
        (3, toxic_suffix_text),
    ]
    documents = with_conflicting_columns(create_documents_df(spark, unseen_rows))
    assert collect_sorted_rows(
        toxicity.drop_toxic(documents, model)
    ) == collect_sorted_rows(documents.where("doc_id = 2"))
    scores = model.score(odd_documents).collect()
    assert len(scores) == len(make_edge_case_rows())
    assert all(0 <= row.score < 0.5 for row in scores)
    assert model.score(no_documents).collect() == []


@pytest.mark.parametrize(
    "labels, toxic", [([], False), ([(0, 0)], False), ([(4, 1)], True)]
)
def test_score_is_constant_when_a_class_is_missing(spark, odd_documents, labels, toxic):
    model = toxicity.train(odd_documents, spark.createDataFrame(labels, LABEL_SCHEMA))
    (score,) = {row.score for row in model.score(odd_documents).collect()}
    assert (score >= 0.5) == toxic


def test_training_sample_respects_row_and_byte_limits(spark):
    documents = create_documents_df(spark, [(n, f"text {n:05d}") for n in range(50)])
    labels = documents.selectExpr("doc_id", "0 AS toxic")
    for limit in ({"max_rows": 9}, {"max_bytes": 99}):
        assert toxicity.train(documents, labels, **limit).base_rate == pytest.approx(
            0.1 / (9 + 1)
        )


def test_holdout_predictions_are_accurate_and_calibrated(spark, large_sample):
    scored = (
        toxicity_scores(spark, large_sample)
        .toPandas()
        .merge(read_sample_labels(large_sample))
    )
    held_out = scored[scored.held_out]
    assert held_out[held_out.toxic == 1].predicted.mean() >= 0.9
    assert held_out[held_out.toxic == 0].predicted.mean() <= 0.01
    assert held_out.score.mean() == pytest.approx(held_out.toxic.mean(), abs=0.02)


def test_scores_are_independent_of_holdout_labels_and_file_layout(
    spark, small_sample, output_dir
):
    labels = read_table(spark, small_sample, "labels")
    flipped_labels = labels.selectExpr(
        "doc_id", f"if({HOLDOUT_PREDICATE}, 1 - toxic, toxic) AS toxic"
    )
    Table(spark, output_dir, "labels").replace(flipped_labels)
    documents = read_table(spark, small_sample, "documents").select("doc_id", "text")
    Table(spark, output_dir, "documents").replace(documents.repartition(2))
    baseline_df, modified_df = (
        toxicity_scores(spark, data_dir) for data_dir in (small_sample, output_dir)
    )
    assert collect_sorted_rows(baseline_df) == collect_sorted_rows(modified_df)
