"""Forecast daily ticket volume per team."""

from collections import Counter
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketmill.model.days import Day, DayRange
from ticketmill.plans.reports.tickets import undeleted_tickets

# Each team's weekly seasonality is shrunk toward the global pattern, weighted as this many tickets.
# Small teams therefore mostly follow the global pattern, while large teams keep their own.
_COMMON_PATTERN_WEIGHT = 500


def forecast_ticket_volume(
    spark: SparkSession,
    data_dir: str,
    *,
    first_day: Day = "2023-01-01",
    last_day: Day = "2023-12-31",
    horizon_days: int = 28,
) -> DataFrame:
    """Return each team's forecast and actual new tickets for the days after the training period.

    The forecast is a least-squares linear trend fitted to the team's daily counts in that period,
    multiplied by a day-of-week seasonal factor.
    """
    train_range = DayRange.of(first_day, last_day)
    horizon = DayRange(
        train_range.last + timedelta(days=1),
        train_range.last + timedelta(days=horizon_days),
    )
    tickets = undeleted_tickets(spark, data_dir, "owner_team").selectExpr(
        "owner_team", "date(created_date) AS day"
    )

    # With day offsets centered on the period's midpoint, the fit needs only two sums. Days with no
    # tickets contribute to neither, so they do not need to be zero-filled.
    num_days = len(train_range)
    offset_expr = f"(datediff(day, DATE '{train_range.first}') - {(num_days - 1) / 2}D)"
    sum_squared_offsets = max(num_days * (num_days**2 - 1) / 12, 1)
    trend = f"tickets / {num_days} + offsets / {sum_squared_offsets}D * {offset_expr}"

    weekday_counts = Counter(day.weekday() for day in train_range)
    weekday_factors = ", ".join(
        (
            f"avg(int(weekday(day) = {weekday})) * {num_days / weekday_counts[weekday]}D"
            if weekday_counts[weekday]
            else "1D"
        )
        for weekday in range(7)
    )
    team_weight = f"tickets / (tickets + {_COMMON_PATTERN_WEIGHT})"
    seasonality = f"{team_weight} * own[weekday(day)] + (1 - {team_weight}) * common[weekday(day)]"

    train_df = tickets.filter(train_range.contains("day"))
    team_stats = train_df.groupBy("owner_team").agg(
        F.expr("count(*) AS tickets"),
        F.expr(f"sum({offset_expr}) AS offsets"),
        F.expr(f"array({weekday_factors}) AS own"),
    )
    actuals = (
        tickets.filter(horizon.contains("day")).groupBy("owner_team", "day").count()
    )
    return (
        team_stats.withColumn(
            "common", train_df.selectExpr(f"array({weekday_factors})").scalar()
        )
        .selectExpr(
            "*",
            f"explode(sequence(DATE '{horizon.first}', DATE '{horizon.last}')) AS day",
        )
        .join(actuals, ["owner_team", "day"], "left")
        .selectExpr(
            "owner_team",
            "day AS forecast_day",
            "coalesce(count, 0) AS actual",
            f"greatest({trend}, 0) * ({seasonality}) AS forecast",
        )
    )
