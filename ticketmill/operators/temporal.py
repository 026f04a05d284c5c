"""Temporal joins and interval merging that avoid a per-key Cartesian product."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticketmill.functions.quoting import listed, struct_of
from ticketmill.operators.sequences import RunningAggregate, with_running_aggregates


def asof_join(
    probes: DataFrame,
    events: DataFrame,
    keys: Sequence[str],
    time_col: str,
    identity: str,
) -> DataFrame:
    """As-of join each probe row to the latest strictly earlier event with the same key.

    Adds ``match``, a struct of the event's non-key columns, or null. Timestamp ties resolve to the
    greatest struct. ``identity`` must be unique on each side, and a probe skips the event with the
    same identity. Rows with a null timestamp never match, on either side.
    """
    event_struct = struct_of(name for name in events.columns if name not in keys)
    common_cols = [*keys, time_col, identity]
    timeline = probes.selectExpr(*common_cols, "struct(*) AS _probe").unionByName(
        events.filter(f"{time_col} IS NOT NULL").selectExpr(
            *common_cols, f"{event_struct} AS _event"
        ),
        allowMissingColumns=True,
    )
    # Probes have a null _event, so they sort before events with the same timestamp.
    order = [time_col, "_event", identity]
    return (
        with_running_aggregates(
            timeline, keys, order, _last=RunningAggregate("last", "_event")
        )
        .groupBy(identity)
        .agg(
            F.expr("max(_probe) AS _probe"),
            F.expr("max(_last) FILTER (WHERE _event IS NULL) AS _last"),
            F.expr("max(_last) FILTER (WHERE _event IS NOT NULL) AS _before_own"),
        )
        .filter("_probe IS NOT NULL")
        .selectExpr(
            "_probe.*",
            f"if(_last.{identity} = {identity}, _before_own, _last) AS match",
        )
    )


def range_join(
    df: DataFrame, time_col: str, periods: DataFrame, start_col: str, end_col: str
) -> DataFrame:
    """Inner join each row to the period containing its ``time_col``, adding the period's bounds.

    Periods must be disjoint. Both bounds are inclusive, and null timestamps never match. Rows and
    periods are unioned into one timeline, where only the most recently started period can contain
    a row, so either side can be arbitrarily large.
    """
    timestamped_df = df.filter(f"{time_col} IS NOT NULL").selectExpr(
        f"{time_col} AS _time", "struct(*) AS _row"
    )
    period_starts = periods.selectExpr(
        f"{start_col} AS _time", f"struct({start_col}, {end_col}) AS _period"
    )
    timeline = timestamped_df.unionByName(
        period_starts, allowMissingColumns=True
    ).selectExpr("*", "0 AS _line")
    # Periods have a null _row, so they sort before rows with the same timestamp as their start.
    return (
        with_running_aggregates(
            timeline,
            ["_line"],
            ["_time", "_row"],
            _last=RunningAggregate("last", "_period"),
        )
        .filter(f"_row IS NOT NULL AND _time <= _last.{end_col}")
        .select("_row.*", "_last.*")
    )


def with_min_event_within(
    probes: DataFrame,
    events: DataFrame,
    keys: Sequence[str],
    time_col: str,
    lookahead: timedelta,
) -> DataFrame:
    """Match each distinct probe row to its key's minimum event in ``[time, time + lookahead]``.

    Adds ``match``, a struct of the event's non-key columns, or null. Events are compared by those
    columns in order. ``time_col`` must be a non-null ``timestamp_ntz``. Both bounds are inclusive.

    Time is divided into buckets of width ``lookahead``. A probe's range covers the rest of its own
    bucket and the start of the next, so one backward and one forward running minimum suffice.
    """
    bucket_width = lookahead // timedelta(microseconds=1)
    since_epoch = f"{time_col} - TIMESTAMP_NTZ '1970-01-01 00:00:00'"
    epoch_micros = f"bigint(CAST({since_epoch} AS DECIMAL(18, 6)) * 1000000)"
    offset = f"pmod({epoch_micros}, {bucket_width})"
    bucket = f"({epoch_micros} - {offset}) DIV {bucket_width}"

    def stack_directions(forward_bucket: str) -> str:
        backward = f"false, {bucket}, -{offset}"
        forward = f"true, {forward_bucket}, {offset}"
        return f"stack(2, {backward}, {forward}) AS (_forward, _slot, _offset)"

    event_struct = struct_of(name for name in events.columns if name not in keys)
    timeline = probes.selectExpr(
        *keys, "struct(*) AS _probe", stack_directions(f"{bucket} + 1")
    ).unionByName(
        events.selectExpr(*keys, f"{event_struct} AS _event", stack_directions(bucket)),
        allowMissingColumns=True,
    )
    # Events have a null _probe, so they sort before probes with the same timestamp.
    running_min_df = with_running_aggregates(
        timeline.distinct(),
        [*keys, "_forward", "_slot"],
        ["_offset", "_probe", "_event"],
        _least=RunningAggregate("min", "_event"),
    )
    return (
        running_min_df.filter("_probe IS NOT NULL")
        .groupBy("_probe")
        .agg(F.expr("min(_least) AS match"))
        .selectExpr("_probe.*", "match")
    )


def merge_periods(
    df: DataFrame, keys: Sequence[str], start_col: str, end_col: str, weight: str
) -> DataFrame:
    """Merge each key's periods that overlap or are at most one day apart, summing ``weight``.

    ``start_col`` and ``end_col`` must both be dates or both timestamps. Periods that start on the
    same day always merge, so they are pre-aggregated and the window sees one row per key and day.
    """
    period_aggs = [
        F.min(start_col).alias(start_col),
        F.max(end_col).alias(end_col),
        F.sum(weight).alias(weight),
    ]
    daily_df = df.groupBy(*keys, F.expr(f"date({start_col}) AS _day")).agg(*period_aggs)
    window = f"PARTITION BY {listed(keys)} ORDER BY _day ROWS BETWEEN UNBOUNDED PRECEDING AND"
    merge_cutoff = f"max({end_col}) OVER ({window} 1 PRECEDING) + INTERVAL 1 DAY"
    return (
        daily_df.selectExpr("*", f"{start_col} > {merge_cutoff} AS _after_gap")
        .selectExpr("*", f"count_if(_after_gap) OVER ({window} CURRENT ROW) AS _period")
        .groupBy(*keys, "_period")
        .agg(*period_aggs)
        .drop("_period")
    )
