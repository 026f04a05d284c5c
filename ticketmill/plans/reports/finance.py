"""Cost, charge and payment reports. Non-finite amounts are treated as missing."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketmill.functions import money
from ticketmill.functions.missing import finite_or_null, is_finite, or_zero
from ticketmill.model.days import Day, parse_day
from ticketmill.plans.reports.tickets import undeleted_tickets


def service_margin_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up charges, costs and margin by service and warranty, with subtotals and a grand total."""
    keys = ["service_first_level", "warranty"]
    measures = ["tickets", "loss_tickets", "charged", "cost"]
    details = (
        undeleted_tickets(spark, data_dir, *keys)
        .filter(f"{is_finite('real_client_charge')} AND {is_finite('service_cost')}")
        .groupBy(*keys)
        .agg(
            F.expr("count(*) AS tickets"),
            F.expr("count_if(real_client_charge < service_cost) AS loss_tickets"),
            F.expr("sum(real_client_charge) AS charged"),
            F.expr("sum(service_cost) AS cost"),
        )
    )
    # The rollup triples its input rows, so run it on pre-aggregated groups instead of tickets.
    level = (
        "CASE grouping_id() WHEN 0 THEN 'detail' WHEN 1 THEN 'service' ELSE 'total' END"
    )
    margin_share = (
        "if(charged >= 0.01, (charged - cost) / charged, NULL) AS margin_share"
    )
    return (
        details.rollup(*keys)
        .agg(
            F.expr(f"{level} AS level"), *[F.expr(f"sum({m}) AS {m}") for m in measures]
        )
        .selectExpr("level", *keys, *measures, margin_share)
    )


def cost_estimate_variance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare estimated and actual service cost by category. The estimate is stored as text."""
    estimate = money.decimal_number(money.strip_currency("estimated_service_cost"))
    return (
        undeleted_tickets(spark, data_dir, "category")
        .filter(
            f"service_cost > 0 AND {is_finite('service_cost')} AND estimated_service_cost <> ''"
        )
        .selectExpr("category", "service_cost", f"{estimate} AS estimate")
        .groupBy("category")
        .agg(
            F.expr("count(estimate) AS compared"),
            F.expr("count_if(estimate IS NULL) AS unreadable"),
            F.expr("count_if(service_cost > estimate) AS overruns"),
            F.expr("sum(estimate) AS estimated_total"),
            F.expr(
                "sum(service_cost) FILTER (WHERE estimate IS NOT NULL) AS actual_total"
            ),
            F.expr("avg(abs(service_cost - estimate)) AS mean_abs_error"),
        )
    )


def monthly_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the down payments and final payments received each month, with a running total."""
    unpivot_expr = """stack(2, true, payment_entry_date, entry_value,
        false, final_payment_date, final_payment_value) AS (is_entry, day, amount)"""
    monthly_totals = (
        undeleted_tickets(spark, data_dir)
        .selectExpr("id", unpivot_expr)
        .filter(f"day IS NOT NULL AND {is_finite('amount')}")
        .groupBy(F.expr("trunc(day, 'month') AS payment_month"))
        .agg(
            F.expr("count(*) AS payments"),
            F.expr("count(DISTINCT id) AS tickets"),
            F.expr("sum(if(is_entry, amount, 0)) AS entry_total"),
            F.expr("sum(if(is_entry, 0, amount)) AS final_total"),
        )
    )
    # An unpartitioned window is safe here: one row per month, regardless of input size.
    return monthly_totals.selectExpr(
        "*",
        "sum(entry_total + final_total) OVER (ORDER BY payment_month) AS running_total",
    )


def unpaid_balances(
    spark: SparkSession, data_dir: str, *, as_of: Day = "2024-01-31"
) -> DataFrame:
    """Return the tickets resolved by ``as_of`` that have an outstanding balance on that date."""
    as_of_date = f"DATE '{parse_day(as_of)}'"
    payment_columns = {
        "payment_entry_date": "entry_value",
        "final_payment_date": "final_payment_value",
    }
    paid_expr = " + ".join(
        or_zero(
            f"if({date_column} <= {as_of_date}, {finite_or_null(amount_column)}, NULL)"
        )
        for date_column, amount_column in payment_columns.items()
    )
    return (
        undeleted_tickets(spark, data_dir, "owner_team")
        .filter(
            f"date(resolved_in) <= {as_of_date} AND {is_finite('real_client_charge')}"
        )
        .selectExpr(
            "id",
            "owner_team",
            f"datediff({as_of_date}, date(resolved_in)) AS days_since_resolved",
            "real_client_charge AS charged",
            f"{paid_expr} AS paid",
        )
        .selectExpr("*", "round(charged - paid, 2) AS balance")
        .filter("balance > 0")
    )
