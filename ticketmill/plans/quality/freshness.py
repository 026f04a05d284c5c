"""Freshness checks: source-to-target reconciliation and lookback window tuning."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketmill.functions.times import utc_to_local_date, local_seconds
from ticketmill.model.days import LOOKBACK_DAYS
from ticketmill.model.versions import select_timestamped_fetches
from ticketmill.operators.cleanse import keep_identified
from ticketmill.sources.datasets import read_table


def reconcile_source_target(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each ticket's latest landed update time with the stored one to find missed changes."""
    source_updates = (
        keep_identified(read_table(spark, data_dir, "ticket_docs"), "id")
        .selectExpr("id", f"{local_seconds('lastUpdate')} AS source_update")
        .groupBy("id")
        .agg(F.expr("max(source_update) AS source_update"), F.expr("true AS is_landed"))
    )
    stored_updates = read_table(spark, data_dir, "stored_tickets").selectExpr(
        "id", "last_update AS stored_update", "true AS is_stored"
    )
    # Wrapping in a struct makes null compare as earlier than any timestamp.
    verdict_expr = """CASE WHEN is_stored IS NULL THEN 'missing'
        WHEN is_landed IS NULL THEN 'not_fetched'
        WHEN struct(source_update) > struct(stored_update) THEN 'stale'
        WHEN struct(source_update) < struct(stored_update) THEN 'ahead'
        ELSE 'current' END AS verdict"""
    joined = source_updates.join(stored_updates, "id", "full")
    return joined.selectExpr("id", "source_update", "stored_update", verdict_expr)


def lookback_coverage(
    spark: SparkSession, data_dir: str, *, lookback_days: int = LOOKBACK_DAYS
) -> DataFrame:
    """Count changes by arrival lag in days, to check that the lookback window is long enough."""
    lag_days = (
        f"greatest(datediff({utc_to_local_date('first_seen')}, date(updated_at)), 0)"
    )
    counts_by_lag = (
        select_timestamped_fetches(
            read_table(spark, data_dir, "ticket_docs"), "fetched_at"
        )
        .groupBy("id", "updated_at")
        .agg(F.expr("min(fetched_at) AS first_seen"))
        .groupBy(F.expr(f"{lag_days} AS lag_days"))
        .agg(F.expr("count(*) AS changes"), F.expr("count(DISTINCT id) AS tickets"))
    )
    # Unpartitioned windows are safe here: one row per lag value, regardless of input size.
    return counts_by_lag.selectExpr(
        "*",
        "sum(changes) OVER (ORDER BY lag_days) / sum(changes) OVER () AS covered_share",
        f"lag_days > {lookback_days} AS beyond_lookback",
    )


def refetch_overhead(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the share of each day's fetches that returned an already fetched change.

    This is the cost of the lookback window, to be weighed against ``lookback_coverage``.
    """
    fetch_day = f"{utc_to_local_date('fetched_at')} AS fetch_day"
    # The window input is pre-aggregated to one row per change and day, regardless of fetch count.
    is_new = "fetch_day = min(fetch_day) OVER (PARTITION BY id, updated_at) AS is_new"
    return (
        select_timestamped_fetches(
            read_table(spark, data_dir, "ticket_docs"), fetch_day
        )
        .groupBy("id", "updated_at", "fetch_day")
        .agg(F.expr("count(DISTINCT fetch_id) AS fetches"))
        .selectExpr("fetch_day", "fetches", is_new)
        .groupBy("fetch_day")
        .agg(
            F.expr("sum(fetches) AS fetches"), F.expr("count_if(is_new) AS new_changes")
        )
        .selectExpr("*", "(fetches - new_changes) / fetches AS repeated_share")
    )
