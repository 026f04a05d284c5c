"""End-to-end tests of the pipeline stages on sample data with injected synthetic documents."""

import random
from collections import Counter
from itertools import chain

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    read_sample_labels,
    create_documents_df,
    unpack_token_ids,
    with_conflicting_columns,
    words_of,
)
from ticketmill.llm.tokenization import resolve_tokenizer_path


def test_each_stage_removes_its_injected_content(spark, sample, tmp_path, monkeypatch):
    original = pq.read_table(f"{sample}/documents.parquet")
    labels = read_sample_labels(sample)
    clean_docs = (
        original.to_pandas()
        .merge(labels)
        .query("quality == 1 and toxic == 0 and lang == 'en'")
    )
    source_words = words_of(" ".join(clean_docs.text))
    text_a, text_b, text_c = (
        " ".join(source_words[start::97][:400]) for start in range(3)
    )
    injected = {
        5000: text_a,
        5001: f"{text_b} idiot moron stupid scum loser",
        5002: text_b.upper().replace(" ", "!! "),
        5003: text_a.replace(" ", "  "),
        5004: f"{text_c} {' '.join(words_of(text_a)[100:160])}",
        5005: None,
    }
    rows = [
        {"doc_id": doc_id, "text": text, "lang": "en"}
        for doc_id, text in injected.items()
    ]
    documents = pa.concat_tables(
        [original, pa.Table.from_pylist(rows, original.schema)]
    )
    documents = documents.append_column("version", documents["doc_id"])
    pq.write_table(documents, tmp_path / "documents.parquet")
    labels.to_parquet(tmp_path / "labels.parquet")

    stage_inputs = []

    def capture_input(stage):
        def wrapper(spark, docs, data_dir):
            assert docs.columns == documents.column_names
            stage_inputs.append({row.doc_id: row for row in docs.collect()})
            return stage(spark, docs, data_dir)

        return wrapper

    stages = [(name, capture_input(stage)) for name, stage in corpus_pipeline.STAGES]
    monkeypatch.setattr(corpus_pipeline, "STAGES", stages)
    segments = (
        corpus_pipeline.run(spark, str(tmp_path)).orderBy("doc_id", "start").collect()
    )

    dropped_ids = [
        injected.keys() & (a.keys() - b.keys())
        for a, b in zip(stage_inputs, stage_inputs[1:])
    ]
    assert dropped_ids == [{5001}, {5002, 5005}, {5003}, set()]
    final_docs = stage_inputs[-1]
    assert (final_docs[5000].text, final_docs[5004].text.strip()) == (text_a, text_c)
    assert all(row.n_chars == len(row.text) for row in final_docs.values())
    assert len(final_docs) > 0.65 * len(documents)

    tokenizer = Tokenizer.from_file(resolve_tokenizer_path("byte_bpe_50k.json"))
    expected = [
        [*tokenizer.encode(row.text).ids, 0] for _, row in sorted(final_docs.items())
    ]
    assert [n for segment in segments for n in unpack_token_ids(segment.ids)] == [
        *chain(*expected)
    ]


@pytest.fixture(scope="module")
def odd_corpus(small_sample):
    """Clean documents, preceded by edge-case rows (negative or null IDs) built from their words."""
    documents = pq.read_table(f"{small_sample}/documents.parquet").to_pandas()
    clean_docs = documents.merge(read_sample_labels(small_sample)).query(
        "quality == 1 and toxic == 0"
    )
    source_words = words_of(" ".join(clean_docs.query("lang == 'en'").text))
    duplicate_text, null_id_text, shared_text, long_text = (
        " ".join(random.Random(seed).choices(source_words, k=size))
        for seed, size in enumerate([200, 200, 200, 30_000])
    )
    edge_cases = [
        (-9, None),
        (-8, ""),
        (-7, duplicate_text),
        (-7, duplicate_text),
        (None, null_id_text),
        (-6, long_text),
    ]
    edge_cases += [(-5, shared_text), (-4, shared_text)]
    return [
        *edge_cases,
        *clean_docs[["doc_id", "text", "lang"]].itertuples(index=False),
    ]


@pytest.mark.parametrize(
    "name, dropped",
    [
        ("toxicity", []),
        ("quality", [-9, -8]),
        ("near_duplicates", [-8, -7, -4]),
        ("repeated_passages", [-4]),
    ],
)
def test_each_filter_drops_expected_edge_case_rows(
    spark, small_sample, odd_corpus, name, dropped
):
    documents = with_conflicting_columns(
        create_documents_df(spark, odd_corpus)
    ).selectExpr("*", "0L AS n_chars")
    filtered_df = dict(corpus_pipeline.STAGES)[name](spark, documents, small_sample)
    assert filtered_df.columns == documents.columns
    edge_case_rows = filtered_df.where("doc_id < 0 OR doc_id IS NULL").collect()
    input_counts = Counter(odd_corpus[:8])
    expected = input_counts - Counter(row for row in input_counts if row[0] in dropped)
    assert Counter((row.doc_id, row.text) for row in edge_case_rows) == expected
    assert all(
        row[column] == column
        for row in edge_case_rows
        for column in CONFLICTING_COLUMNS
    )


def test_packs_all_edge_case_rows(spark, small_sample, odd_corpus):
    rows = odd_corpus[:8]
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path("byte_bpe_50k.json"))
    segments_df = corpus_pipeline.pack_sequences(
        spark, with_conflicting_columns(create_documents_df(spark, rows)), small_sample
    )
    packed_counts = Counter(
        (segment.doc_id, n)
        for segment in segments_df.collect()
        for n in unpack_token_ids(segment.ids)
    )
    expected_tokens = (
        (doc_id, n)
        for doc_id, text in rows
        for n in [*tokenizer.encode(text or "").ids, 0]
    )
    assert packed_counts == Counter(expected_tokens)


def test_empty_corpus_produces_empty_output(spark, small_sample, tmp_path):
    for name in ("documents.parquet", "labels.parquet"):
        pq.write_table(
            pq.read_table(f"{small_sample}/{name}").slice(0, 0), tmp_path / name
        )
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
