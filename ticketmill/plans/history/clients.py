"""Client contact details, repeat tickets and downtime, derived from ticket documents."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketmill.functions.times import hours_between, local_date, local_time
from ticketmill.model.custom_fields import Field, field_text
from ticketmill.model.days import Day, parse_day
from ticketmill.model.versions import MAIN_CLIENT, get_latest_undeleted
from ticketmill.operators.cleanse import keep_identified
from ticketmill.operators.nested import snake_case
from ticketmill.operators.temporal import merge_periods, asof_join
from ticketmill.scratch import materialize, new_scratch_path
from ticketmill.sources.datasets import read_table
from ticketmill.sources.tables import Table


def client_directory(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Write and return one record per client, with the last known value of each contact field."""
    last_known_aggs = [
        F.expr(
            f"max_by({field}, if({field} <> '', mention, NULL)) AS {snake_case(field)}"
        )
        for field in ("businessName", "email", "phone")
    ]
    clients = (
        keep_identified(read_table(spark, data_dir, "ticket_docs"), "id")
        .selectExpr("id AS ticket_id", "fetch_id", "fetched_at", "posexplode(clients)")
        .selectExpr(
            "ticket_id", "fetched_at", "struct(fetch_id, pos) AS mention", "col.*"
        )
        .transform(keep_identified, "id")
        .groupBy(F.expr("id AS client_id"))
        .agg(
            *last_known_aggs,
            F.expr("count(DISTINCT ticket_id) AS tickets"),
            F.expr("min(fetched_at) AS first_seen"),
            F.expr("max(fetched_at) AS last_seen"),
        )
    )
    table = Table(
        spark, output_dir or new_scratch_path(spark, "clients"), "client_directory"
    )
    table.replace(clients)
    return table.read()


def repeat_tickets(
    spark: SparkSession, data_dir: str, *, within_days: int = 30
) -> DataFrame:
    """Find tickets opened soon after another for the same client and service was resolved."""
    join_keys = ["client_id", "service"]
    documents = read_table(spark, data_dir, "ticket_docs")
    service_expr = "serviceFirstLevel AS service"
    tickets = materialize(
        get_latest_undeleted(
            documents, MAIN_CLIENT, service_expr, "createdDate", "resolvedIn"
        )
        .filter("client_id <> '' AND service <> ''")
        .selectExpr(
            *join_keys,
            "id",
            f"{local_time('createdDate')} AS created_at",
            f"{local_time('resolvedIn')} AS resolved_at",
        )
    )
    created_events = tickets.selectExpr(*join_keys, "created_at AS time", "id")
    resolved_events = tickets.selectExpr(*join_keys, "resolved_at AS time", "id")
    return (
        asof_join(created_events, resolved_events, join_keys, "time", identity="id")
        .filter(f"time - match.time <= INTERVAL {within_days} DAYS")
        .selectExpr(
            "id",
            "match.id AS previous_id",
            *join_keys,
            f"{hours_between('match.time', 'time')} AS gap_hours",
        )
    )


def client_downtime(
    spark: SparkSession, data_dir: str, *, as_of: Day = "2024-06-30"
) -> DataFrame:
    """Merge each client's plant outages into periods so that no day is counted twice.

    A missing or unparseable end date defaults to ``as_of``.
    """
    start = f"{field_text(Field.PLANT_DOWNTIME_START_DATE)} AS start_text"
    end = f"{field_text(Field.PLANT_DOWNTIME_SOLUTION_DATE)} AS end_text"
    outages = (
        get_latest_undeleted(
            read_table(spark, data_dir, "ticket_docs"), MAIN_CLIENT, start, end
        )
        .selectExpr(
            "client_id",
            f"{local_date('start_text')} AS first_day",
            f"coalesce({local_date('end_text')}, DATE '{parse_day(as_of)}') AS last_day",
            "1 AS tickets",
        )
        .filter("client_id <> '' AND first_day <= last_day")
    )
    periods = merge_periods(
        outages, ["client_id"], "first_day", "last_day", weight="tickets"
    )
    down_days_expr = "datediff(last_day, first_day) + 1 AS down_days"
    return periods.selectExpr(
        "client_id", "first_day", "last_day", down_days_expr, "tickets"
    )
