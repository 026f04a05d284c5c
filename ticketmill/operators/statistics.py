"""Exact statistics computed without collecting a group's values in a single task."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticketmill.functions.missing import nan_to_null
from ticketmill.functions.quoting import listed, literal, quoted
from ticketmill.operators.sequences import RunningAggregate, with_running_aggregates


def exact_median(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Return the count (``size``) and exact ``median`` of each key's non-null values.

    Spark's built-in ``median`` holds a group's distinct values in one task's memory. This instead
    counts each value, computes cumulative counts and averages the one or two middle values.
    """
    value_counts = (
        df.filter(f"{quoted(value_col)} IS NOT NULL").groupBy(*keys, value_col).count()
    )
    cumulative_counts = with_running_aggregates(
        value_counts,
        keys,
        [value_col],
        _below=RunningAggregate("sum", "count"),
        size=RunningAggregate("sum", "count", whole_key=True),
    )
    is_middle = (
        "size BETWEEN 2 * coalesce(_below, 0) AND 2 * (coalesce(_below, 0) + count)"
    )
    return (
        cumulative_counts.filter(is_middle)
        .groupBy(*keys, "size")
        .agg(F.avg(value_col).alias("median"))
    )


def with_share_and_rank(df: DataFrame, keys: Sequence[str], size_col: str) -> DataFrame:
    """Add each row's ``share`` of its key's ``size_col`` total, and its descending ``rank``.

    Rows of equal size have the same share and rank, so the window runs over distinct sizes only.
    Sizes that sum to N have fewer than 2 * sqrt(N) distinct values. ``df`` is read twice.
    """
    key_window = f"PARTITION BY {listed(keys)}"
    size_counts = df.groupBy(*keys, size_col).agg(F.expr("count(*) AS _tied"))
    ranked_df = size_counts.selectExpr(
        *keys,
        size_col,
        f"{size_col} / sum({size_col} * _tied) OVER ({key_window}) AS share",
        f"int(sum(_tied) OVER ({key_window} ORDER BY {size_col} DESC) - _tied + 1) AS rank",
    )
    return df.join(ranked_df, [*keys, size_col], "left")


def profile_columns(df: DataFrame) -> DataFrame:
    """Return one row per column with its null, blank and distinct counts and maximum string length.

    The table is scanned once. Grouping by column and value first distributes high-cardinality
    columns across all tasks and pre-aggregates low-cardinality columns before the shuffle.
    """
    value_exprs = []
    for name, dtype in df.dtypes:
        # Adding zero normalizes -0.0 to 0.0, so that equal numbers cast to the same string.
        is_floating = dtype in ("float", "double")
        value_exprs.append(
            f"{nan_to_null(quoted(name))} + 0" if is_floating else quoted(name)
        )
    string_casts = ", ".join(f"string({expr})" for expr in value_exprs)
    name_literals = ", ".join(map(literal, df.columns))
    string_flags = ", ".join(str(dtype == "string") for _, dtype in df.dtypes)

    value_counts = df.selectExpr(
        f"posexplode(array({string_casts})) AS (position, value)"
    )
    value_counts = value_counts.groupBy("position", "value").count()
    column_positions = df.sparkSession.range(len(value_exprs), numPartitions=1)
    return (
        value_counts.union(column_positions.selectExpr("int(id)", "string(NULL)", "0L"))
        .groupBy("position")
        .agg(
            F.expr("sum(count) AS total_rows"),
            F.expr("sum(if(value IS NULL, count, 0)) AS null_count"),
            F.expr("sum(if(value = '', count, 0)) AS blank_count"),
            F.expr("count_if(value <> '') AS distinct_values"),
            F.expr("max(length(value)) AS max_length"),
        )
        .selectExpr(
            f"array({name_literals})[position] AS column_name",
            "total_rows",
            "null_count",
            "blank_count",
            "distinct_values",
            f"if(array({string_flags})[position], max_length, NULL) AS max_length",
        )
    )
