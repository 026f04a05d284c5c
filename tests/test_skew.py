"""Skew handling: a key holding a third of the rows is not processed by a single task."""

from collections import Counter

import pytest

from tests.comparing import assert_same_rows, get_physical_plan
from ticketmill.model.versions import get_latest_versions
from ticketmill.operators import descendants, graph
from ticketmill.operators.joins import salted_join
from ticketmill.plans.extract.payloads import Extraction
from ticketmill.plans.hierarchy.links import (
    hierarchy_link_audit,
    ticket_families,
    ticket_roots,
)
from ticketmill.scratch import materialize, materialize_counting
from ticketmill.sources.datasets import read_table
from ticketmill.sources.tables import Table

# Simulate a terabyte-scale input with a few thousand rows: many tasks and no broadcast joins.
LARGE_INPUT_CONF = {
    "spark.sql.shuffle.partitions": "16",
    "spark.sql.files.maxPartitionBytes": "64k",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "3",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
}


@pytest.fixture
def as_if_large(spark):
    original_conf = {name: spark.conf.get(name) for name in LARGE_INPUT_CONF}
    for name, value in LARGE_INPUT_CONF.items():
        spark.conf.set(name, value)
    yield
    for name, value in original_conf.items():
        spark.conf.set(name, value)


@pytest.fixture
def hub(spark, tmp_path, as_if_large):
    """Write a skewed dataset where every third ticket is a child of ticket 1; return its path."""
    documents_df = spark.range(1, 30_000).selectExpr(
        "id AS fetch_id",
        "id",
        "'2024-03-01' AS lastUpdate",
        "array(struct(if(id % 3 = 0, 1, -id) AS id)) AS parentTickets",
        "CAST(NULL AS ARRAY<STRUCT<id: BIGINT>>) AS childrenTickets",
    )
    Table(spark, str(tmp_path), "ticket_docs").replace(documents_df)
    return str(tmp_path)


@pytest.mark.parametrize("query", [hierarchy_link_audit, ticket_roots, ticket_families])
def test_hierarchy_queries_use_skew_join(spark, hub, capsys, query):
    result_df = query(spark, hub)
    assert len(result_df.collect()) == 29_999
    assert "skew=true" in get_physical_plan(result_df, capsys)


def test_latest_versions_partially_aggregates_before_single_shuffle(
    spark, small_sample, capsys
):
    plan = get_physical_plan(
        get_latest_versions(read_table(spark, small_sample, "ticket_docs")), capsys
    )
    assert plan.count("hashpartitioning") == 1
    assert plan.index("partial_max_by") < plan.index("hashpartitioning")


@pytest.mark.usefixtures("as_if_large")
def test_salted_join_distributes_hot_key_across_partitions(spark):
    skewed_df = spark.range(30_000).selectExpr("id", "if(id % 3 = 0, 1, id) AS key")
    lookup_df = spark.range(20_000).selectExpr("id AS key", "-id AS value")
    spark.conf.set("spark.sql.adaptive.skewJoin.skewedPartitionFactor", "1000")
    joined_df = salted_join(skewed_df, lookup_df, ["key"], "id", "left")
    rows = joined_df.selectExpr("*", "spark_partition_id()").collect()
    assert_same_rows(
        [row[:3] for row in rows], skewed_df.join(lookup_df, "key", "left").collect()
    )
    assert max(Counter(row[3] for row in rows).values()) < 30_000 / 6


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize(
    "module, step", [(graph, "find_roots"), (descendants, "_ancestor_levels")]
)
def test_graph_iterations_use_skew_join(spark, monkeypatch, capsys, module, step):
    plans = []

    def capture_plan_and_materialize(df, condition):
        df.collect()
        plans.append(get_physical_plan(df, capsys))
        return materialize_counting(df, condition)

    monkeypatch.setattr(module, "materialize_counting", capture_plan_and_materialize)
    edges_df = spark.range(1, 30_000).selectExpr(
        "id AS node", "if(id % 3 = 0, 1, -id) AS parent"
    )
    getattr(module, step)(materialize(edges_df))
    assert "skew=true" in plans[0]


def test_bodies_are_deduplicated_before_join_with_listed_tickets(
    spark, small_sample, output_dir
):
    documents_df = Extraction.from_recording(
        spark, small_sample, output_dir
    ).documents()
    plan = documents_df._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("Join LeftSemi") < plan.rindex("max_by")
    assert plan.count("parseJson") == 1 and "from_json" not in plan
