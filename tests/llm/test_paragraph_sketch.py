"""Test sketch subtraction and peeling (decoding) against Python set differences."""

import random

from xxhash import xxh64_digest

from tests.comparing import get_physical_plan
from tests.llm.corpus import (
    make_edge_case_rows,
    create_documents_df,
    with_conflicting_columns,
)
from ticketmill.llm.paragraph_sketch import (
    DEFAULT_WIDTH,
    NUM_HASH_TABLES,
    compare_versions,
    sketch_documents,
    subtract,
)

PAIR_SCHEMA = "doc_id long, old_text string, new_text string"


def make_paragraphs(numbers):
    return "\n".join(f"Paragraph {number}." for number in numbers)


def digests(text):
    paragraphs = {line.strip(" \t\r") for line in (text or "").split("\n")} - {""}
    return {
        int.from_bytes(xxh64_digest(p.encode(), 42), "big", signed=True)
        for p in paragraphs
    }


def test_recovers_exact_paragraph_diff(spark):
    rng = random.Random(0)
    versions = [
        (make_paragraphs(range(20_000)), make_paragraphs(range(2, 20_001))),
        (make_paragraphs(range(3000)), make_paragraphs(range(2000, 5000))),
        (None, " \n\t\r\n"),
        ("", "new"),
        ("a\r\n\r\nb\na", " b\na "),
        *(
            [make_paragraphs(rng.sample(range(60), rng.randrange(50))) for _ in "ab"]
            for _ in range(300)
        ),
    ]
    pairs = spark.createDataFrame(
        [(n, *pair) for n, pair in enumerate(versions)], PAIR_SCHEMA
    )
    diffs = (
        compare_versions(with_conflicting_columns(pairs)).orderBy("doc_id").collect()
    )
    for row, (old, new) in zip(
        diffs, (map(digests, pair) for pair in versions), strict=True
    ):
        assert (row.removed, row.added) == (sorted(old - new), sorted(new - old))
        assert row.likeness == (len(old & new) / len(old | new) if old | new else 1)
    assert diffs[0].width == DEFAULT_WIDTH
    assert diffs[1].width > 1000


def test_recovers_small_diff_from_stored_sketches_alone(spark):
    texts = [
        make_paragraphs(range(500)),
        make_paragraphs(range(1, 500)),
        make_paragraphs(range(300)),
    ]
    stored_df = sketch_documents(create_documents_df(spark, enumerate(texts)))
    sketches = stored_df.selectExpr(
        "sort_array(collect_list(struct(doc_id, sketch))).sketch AS s"
    )
    small_diff, large_diff = sketches.selectExpr(
        subtract("s[0]", "s[1]"), subtract("s[0]", "s[2]")
    ).first()
    assert [(cell["count"], cell.digests) for cell in small_diff] == [
        (1, *digests(make_paragraphs([0])))
    ]
    assert large_diff is None


def test_handles_edge_case_rows_and_empty_input(odd_documents, no_documents):
    sketch_rows = sketch_documents(odd_documents).collect()
    assert len(sketch_rows) == len(make_edge_case_rows())
    assert (
        max(len(row.sketch) for row in sketch_rows) == NUM_HASH_TABLES * DEFAULT_WIDTH
    )
    digest_sets = {frozenset(digests(text)) for _, text in make_edge_case_rows()}
    assert len({row.fingerprint for row in sketch_rows}) == len(digest_sets)
    assert sketch_documents(no_documents).collect() == []


def test_compare_versions_keeps_duplicate_pairs_and_handles_empty_input(spark):
    pairs = spark.createDataFrame(
        [(1, "a\nb", "a"), (1, "a\nb", "a"), (None, "a", "a")], PAIR_SCHEMA
    )
    similarities = [
        (row.doc_id, row.likeness) for row in compare_versions(pairs).collect()
    ]
    assert similarities == [(1, 0.5), (1, 0.5), (None, 1)]
    assert compare_versions(pairs.limit(0)).collect() == []


def test_compare_versions_plan_has_no_python_udf_or_shuffle(spark, capsys):
    pairs = spark.range(3).selectExpr(
        "id AS doc_id", "string(id) old_text", "'1' new_text"
    )
    plan = get_physical_plan(compare_versions(pairs), capsys)
    assert not [node for node in ("Exchange", "Python", "Arrow") if node in plan]
