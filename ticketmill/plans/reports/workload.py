"""Workload reports: daily backlog, top ticket owners and tag co-occurrence."""

from itertools import combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketmill.model.days import Day, DayRange
from ticketmill.model.ticket_table import TAG_COLUMNS
from ticketmill.plans.reports.tickets import undeleted_tickets
from ticketmill.scratch import materialize


def daily_backlog(
    spark: SparkSession,
    data_dir: str,
    *,
    first_day: Day = "2023-01-01",
    last_day: Day = "2024-01-31",
) -> DataFrame:
    """Count opened, ended and still-open tickets per team for each day in the date range."""
    date_range = DayRange.of(first_day, last_day)
    start = f"DATE '{date_range.first}'"
    end = f"DATE '{date_range.last}'"
    lifetimes_df = (
        undeleted_tickets(spark, data_dir, "owner_team")
        .filter("created_date IS NOT NULL")
        .selectExpr(
            "owner_team",
            "date(created_date) AS opens",
            "date(least(resolved_in, canceled_in, closed_in)) AS ends",
        )
    )
    # The third event has a zero delta and guarantees every team a row on the first day. Events
    # before the date range are also aggregated into that row.
    events = f"stack(3, opens, 1, if(ends < opens, opens, ends), -1, {start}, 0) AS (day, change)"
    daily_changes_df = (
        lifetimes_df.selectExpr("owner_team", events)
        .filter(f"day <= {end}")
        .groupBy("owner_team", F.expr(f"greatest(day, {start}) AS event_day"))
        .agg(
            F.expr(f"count_if(change > 0 AND day >= {start}) AS opened"),
            F.expr(f"count_if(change < 0 AND day >= {start}) AS ended"),
            F.expr("sum(change) AS change"),
        )
    )
    window_spec = "PARTITION BY owner_team ORDER BY event_day"
    return (
        daily_changes_df.selectExpr(
            "*",
            f"sum(change) OVER ({window_spec}) AS open_at_end",
            f"coalesce(lead(event_day) OVER ({window_spec}) - 1, {end}) AS quiet_until",
        )
        .selectExpr(
            "*", "explode(sequence(0, datediff(quiet_until, event_day))) AS days_after"
        )
        .selectExpr(
            "event_day + days_after AS report_day",
            "owner_team",
            "if(days_after = 0, opened, 0) AS opened",
            "if(days_after = 0, ended, 0) AS ended",
            "open_at_end",
        )
    )


def top_owners(spark: SparkSession, data_dir: str, *, places: int = 3) -> DataFrame:
    """Return the top agents by resolved tickets per month and team, breaking ties by name."""
    rank = """row_number() OVER (PARTITION BY resolved_month, owner_team
        ORDER BY resolved DESC, owner_business_name) AS place"""
    month = F.expr("trunc(date(resolved_in), 'month') AS resolved_month")
    return (
        undeleted_tickets(spark, data_dir, "owner_team")
        .filter("resolved_in IS NOT NULL AND owner_business_name <> ''")
        .groupBy(month, "owner_team", "owner_business_name")
        .agg(
            F.expr("count(*) AS resolved"),
            F.expr("coalesce(sum(life_time_working_time), 0) AS working_minutes"),
        )
        .selectExpr(
            "resolved_month",
            "owner_team",
            rank,
            "* EXCEPT (resolved_month, owner_team)",
        )
        .filter(f"place <= {places}")
    )


def tag_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the co-occurrence count and lift for each pair of tags that share a ticket."""
    non_empty_tags = f"array_remove(array_compact(array({', '.join(TAG_COLUMNS)})), '')"
    tags_df = undeleted_tickets(spark, data_dir).selectExpr(
        f"sort_array(array_distinct({non_empty_tags})) AS tags"
    )
    # Compute all counts in one scan, using an empty tag as a wildcard: ('', '') counts all tickets
    # and ('', tag) counts those with the tag. Five tag slots give at most sixteen rows per ticket.
    tag_exprs = [f"get(tags, {i})" for i in range(len(TAG_COLUMNS))]
    pairs = [("''", "''"), *combinations(["''", *tag_exprs], 2)]
    stack_args = ", ".join(f"{tag_a}, {tag_b}" for tag_a, tag_b in pairs)
    counts_df = materialize(
        tags_df.selectExpr(f"stack({len(pairs)}, {stack_args}) AS (tag_a, tag_b)")
        .filter("tag_b IS NOT NULL")
        .groupBy("tag_a", "tag_b")
        .agg(F.expr("count(*) AS tickets"))
    )
    tag_counts_df = counts_df.filter("tag_a = ''").select("tag_b", "tickets")
    total_tickets = counts_df.filter("tag_b = ''").select("tickets").scalar()
    return (
        counts_df.filter("tag_a <> ''")
        .join(tag_counts_df.toDF("tag_a", "tickets_a"), "tag_a")
        .join(tag_counts_df.toDF("tag_b", "tickets_b"), "tag_b")
        .select("tag_a", "tag_b", "tickets", "tickets_a", "tickets_b")
        .withColumn("lift", F.expr("tickets / tickets_a / tickets_b") * total_tickets)
    )
