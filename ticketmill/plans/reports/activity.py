"""Sync activity metrics, estimated with fixed-size mergeable sketches."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketmill.model.days import LOOKBACK_DAYS
from ticketmill.model.versions import MAIN_CLIENT, select_timestamped_fetches
from ticketmill.operators.cleanse import keep_identified
from ticketmill.sources.datasets import read_table

# 2^14 HyperLogLog registers give distinct counts a standard error of 0.8%.
_REGISTER_BITS = 14

# Tracking this many clients bounds the error of each count to 0.03% of total mentions.
_TRACKED_CLIENTS = 10_000

# Per-task sketches are first merged into this many groups, so no single task merges them all.
_MERGE_GROUPS = 256


def approx_active_clients(
    spark: SparkSession, data_dir: str, *, lookback_days: int = LOOKBACK_DAYS
) -> DataFrame:
    """Estimate the number of distinct tickets and clients in each day's sync window.

    Rows are aggregated once into daily sketches, which are then merged for each overlapping window.
    """
    daily_sketches = (
        select_timestamped_fetches(
            read_table(spark, data_dir, "ticket_docs"), "clients.id AS client_ids"
        )
        .selectExpr(
            "date(updated_at) AS day", "id", "explode_outer(client_ids) AS client_id"
        )
        .groupBy("day")
        .agg(
            F.expr(f"hll_sketch_agg(id, {_REGISTER_BITS}) AS tickets"),
            F.expr(
                f"hll_sketch_agg(nullif(client_id, ''), {_REGISTER_BITS}) AS clients"
            ),
        )
    )
    return (
        daily_sketches.selectExpr("*", f"explode(sequence(0, {lookback_days})) AS age")
        .groupBy(F.expr("day + age AS window_end"))
        .agg(
            F.expr("hll_sketch_estimate(hll_union_agg(tickets)) AS tickets"),
            F.expr("hll_sketch_estimate(hll_union_agg(clients)) AS active_clients"),
            F.expr("min(age) = 0 AS has_changes"),
        )
        .filter("has_changes")
        .drop("has_changes")
    )


def approx_busiest_clients(
    spark: SparkSession, data_dir: str, *, least_share: float = 0.0015
) -> DataFrame:
    """Return main clients whose estimated share of fetched documents is at least ``least_share``."""
    if not 0.001 <= least_share <= 1:
        raise ValueError(
            "least_share must be from 0.001, which the sketch can resolve, to 1."
        )
    mentions = read_table(spark, data_dir, "ticket_docs").selectExpr(MAIN_CLIENT)
    sketch = (
        keep_identified(mentions, "client_id")
        .groupBy(F.expr(f"spark_partition_id() % {_MERGE_GROUPS}"))
        .agg(
            F.expr(f"approx_top_k_accumulate(client_id, {_TRACKED_CLIENTS}) AS sketch"),
            F.expr("count(*) AS mentions"),
        )
        # Group by a constant so empty input yields no rows; combining zero sketches would fail.
        .groupBy(F.lit("all"))
        .agg(
            F.expr(f"approx_top_k_combine(sketch, {_TRACKED_CLIENTS}) AS sketch"),
            F.expr("sum(mentions) AS total_mentions"),
        )
    )
    top_k_expr = f"inline(approx_top_k_estimate(sketch, {_TRACKED_CLIENTS})) AS (client_id, mentions)"
    clients = sketch.selectExpr(top_k_expr, "total_mentions")
    return clients.filter(f"mentions >= {least_share} * total_mentions")
