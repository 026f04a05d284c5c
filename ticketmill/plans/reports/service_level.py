"""Reports on SLA compliance, resolution times and satisfaction survey response rates."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketmill.functions.times import hours_between, seconds_between
from ticketmill.model.custom_fields import Field, field_text
from ticketmill.model.days import Day, parse_day
from ticketmill.model.versions import OWNER_TEAM, get_latest_undeleted
from ticketmill.operators.statistics import exact_median, with_share_and_rank
from ticketmill.plans.reports.tickets import undeleted_tickets
from ticketmill.scratch import materialize
from ticketmill.sources.datasets import read_table

# The relative rank error of an approximate percentile is at most 1 / accuracy.
_PERCENTILE_ACCURACY = 2000


def sla_compliance(
    spark: SparkSession, data_dir: str, *, as_of: Day = "2024-02-01"
) -> DataFrame:
    """Count met, breached and pending SLAs by due month and team, at the start of ``as_of``."""
    outcome_expr = f"""CASE WHEN resolved_in <= sla_solution_date THEN 'met'
        WHEN resolved_in IS NOT NULL OR date(sla_solution_date) < DATE '{parse_day(as_of)}'
        THEN 'breached' ELSE 'pending' END AS outcome"""
    count_exprs = [
        F.expr(f"count_if(outcome = '{o}') AS {o}")
        for o in ("met", "breached", "pending")
    ]
    return (
        undeleted_tickets(spark, data_dir, "owner_team")
        .filter("sla_solution_date IS NOT NULL AND canceled_in IS NULL")
        .selectExpr(
            "trunc(date(sla_solution_date), 'month') AS due_month",
            "owner_team",
            outcome_expr,
        )
        .groupBy("due_month", "owner_team")
        .agg(*count_exprs)
        .selectExpr("*", "try_divide(met, met + breached) AS compliance")
    )


def sla_delay_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each team's stated reasons for resolving tickets late, with the median delay."""
    keys = ["owner_team", "sla_delay_reason"]
    delays = (
        undeleted_tickets(spark, data_dir, *keys)
        .filter("resolved_in > sla_solution_date")
        .selectExpr(
            *keys, f"{hours_between('sla_solution_date', 'resolved_in')} AS hours"
        )
    )
    reasons = materialize(exact_median(delays, keys, "hours"))
    return with_share_and_rank(reasons, ["owner_team"], "size").selectExpr(
        *keys,
        "size AS tickets",
        "share",
        "median AS median_delay_hours",
        "rank AS reason_rank",
    )


def approx_resolution_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the p50, p90 and p99 resolution times by category and urgency."""
    keys = ["category", "urgency"]
    percentiles = (
        f"approx_percentile(seconds, array(0.5, 0.9, 0.99), {_PERCENTILE_ACCURACY})"
    )
    return (
        undeleted_tickets(spark, data_dir, *keys)
        .filter("resolved_in >= created_date")
        .selectExpr(
            *keys,
            f"bigint({seconds_between('created_date', 'resolved_in')}) AS seconds",
        )
        .groupBy(*keys)
        .agg(F.expr("count(*) AS tickets"), F.expr(f"{percentiles} AS percentiles"))
        .selectExpr(
            *keys,
            "tickets",
            "percentiles[0] AS p50_seconds",
            "percentiles[1] AS p90_seconds",
            "percentiles[2] AS p99_seconds",
        )
    )


def survey_response_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the satisfaction surveys sent and answered per team, with the response rate."""
    tickets = get_latest_undeleted(
        read_table(spark, data_dir, "ticket_docs"),
        OWNER_TEAM,
        f"{field_text(Field.SATISFACTION_SURVEY_SENT)} = 'Sim' AS was_sent",
        "array_size(satisfactionSurveyResponses) > 0 AS has_answer",
    )
    return (
        tickets.groupBy("owner_team")
        .agg(
            F.expr("count(*) AS tickets"),
            F.expr("count_if(was_sent) AS sent"),
            F.expr("count_if(was_sent AND has_answer) AS answered"),
            F.expr("count_if(NOT was_sent AND has_answer) AS unprompted"),
        )
        .selectExpr("*", "try_divide(answered, sent) AS response_rate")
    )
