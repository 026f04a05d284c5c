"""Test sharding by distributed prefix sums against a sequential pass over the sorted rows."""

import zlib
from collections import Counter
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.comparing import get_physical_plan, collect_sorted_rows
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    make_edge_case_rows,
    generate_text,
    read_sample_texts,
    create_documents_df,
)
from ticketmill.llm.queries import shard_assignments
from ticketmill.llm.sharding import assign_shards, build_shard_manifest, write_shards

PLACEMENT_COLUMNS = ("size", "start", "shard", "slot")


def reference_placements(texts, num_shards):
    """Return the expected ``PLACEMENT_COLUMNS`` values for each text, in input order."""
    sizes = [len((text or "").encode()) + 16 for text in texts]
    placements = []
    total_size = sum(sizes)
    start = 0
    shard_counts = Counter()
    for size in sizes:
        shard = (2 * start + size) * num_shards // (2 * total_size)
        placements.append((size, start, shard, shard_counts[shard]))
        start += size
        shard_counts[shard] += 1
    return placements


def assert_placements_match_reference(sharded_df, rows, num_shards):
    sorted_rows = sorted(sharded_df.collect(), key=lambda row: row.start)
    assert Counter((row.doc_id, row.text) for row in sorted_rows) == Counter(rows)
    ids = [row.doc_id for row in sorted_rows]
    assert ids == sorted(ids, key=lambda doc_id: (doc_id is not None, doc_id))
    expected = reference_placements([row.text for row in sorted_rows], num_shards)
    assert [
        tuple(row[name] for name in PLACEMENT_COLUMNS) for row in sorted_rows
    ] == expected


def test_sample_shards_match_sequential_reference(spark, sample):
    texts = dict(sorted(read_sample_texts(sample).items()))
    placements = reference_placements(texts.values(), 40)
    expected = [
        (doc_id, size, zlib.crc32(text.encode()), "bytes", shard, slot, None)
        for (doc_id, text), (size, _, shard, slot) in zip(texts.items(), placements)
    ]
    assert sorted(map(tuple, shard_assignments(spark, sample).collect())) == expected


@pytest.mark.parametrize("partitions, range_bytes", [(1, 2**20), (7, 3000)])
def test_shards_are_balanced_regardless_of_partitioning(spark, partitions, range_bytes):
    rows = [(n**3 - 500, generate_text(n, 1 + n * 7 % 90)) for n in range(900)]
    sharded_df = assign_shards(
        create_documents_df(spark, rows, partitions), 9, range_bytes=range_bytes
    )
    assert_placements_match_reference(sharded_df, rows, 9)
    manifest = build_shard_manifest(sharded_df).orderBy("shard").collect()
    target_size = sum(row.size for row in manifest) / 9
    max_doc_size = max(len(text) + 16 for _, text in rows)
    assert all(abs(row.size - target_size) <= max_doc_size for row in manifest)
    assert all(a.last_doc_id < b.first_doc_id for a, b in zip(manifest, manifest[1:]))


def test_edge_case_rows_keep_columns_and_long_text_is_not_split(odd_documents):
    sharded_df = assign_shards(odd_documents, 40)
    assert_placements_match_reference(sharded_df, make_edge_case_rows(), 40)
    passthrough_columns = [
        name for name in CONFLICTING_COLUMNS if name not in PLACEMENT_COLUMNS
    ]
    assert [
        sharded_df.first()[name] for name in passthrough_columns
    ] == passthrough_columns


@pytest.mark.parametrize("hot", [lambda n: (5, "same"), lambda n: (None, f"{n:04}")])
def test_hot_key_is_spread_across_partitions(spark, hot):
    rows = [hot(n) for n in range(3000)] + [(n, f"{n:04}") for n in range(3000)]
    sharded_df = assign_shards(create_documents_df(spark, rows), 4, range_bytes=4000)
    assert_placements_match_reference(sharded_df, rows, 4)
    partition_counts = Counter(
        partition_id
        for partition_id, _ in sharded_df.selectExpr(
            "spark_partition_id()", "slot"
        ).collect()
    )
    assert max(partition_counts.values()) < 600


def test_writes_sorted_shards_and_refuses_to_overwrite(spark, output_dir):
    documents = create_documents_df(
        spark, [(n, generate_text(n, 30)) for n in reversed(range(400))]
    )
    written_df = write_shards(documents, output_dir, 3)
    assert collect_sorted_rows(written_df) == collect_sorted_rows(
        assign_shards(documents, 3)
    )
    files = sorted(Path(output_dir).glob("shard=*/*.parquet"))
    assert [n for f in files for n in pq.read_table(f)["doc_id"].to_pylist()] == list(
        range(400)
    )
    with pytest.raises(Exception, match="PATH_ALREADY_EXISTS"):
        write_shards(documents, output_dir, 3)


def test_plan_has_no_python_udfs_or_cross_joins(spark, sample, capsys):
    plan = get_physical_plan(
        assign_shards(spark.read.parquet(f"{sample}/documents.parquet"), 5), capsys
    )
    assert not any(
        node in plan for node in ("Python", "Arrow", "Cartesian", "NestedLoop")
    )


def test_handles_empty_input_and_rejects_zero_shards(no_documents, output_dir):
    assert write_shards(no_documents, output_dir, 40).collect() == []
    with pytest.raises(ValueError):
        assign_shards(no_documents, 0)
