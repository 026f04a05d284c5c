"""Ordered per-key window computations that stay parallel under data skew.

A plain window sorts all of a key's rows in one task. Here, skewed keys are split into chunks at
sampled rows, each chunk gets its own window, and one summary row per chunk propagates results
across chunk boundaries. Split points follow the data distribution, so a burst of rows within one
second is split like any other range. They affect only partitioning, never the result.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticketmill.functions.quoting import Sql, listed, quoted, struct_of
from ticketmill.scratch import materialize, materialize_counting

CHUNK_ROWS_SETTING = "spark.ticketmill.pieceRows"
DEFAULT_CHUNK_ROWS = 50_000

# Bounds both broadcasts below: at most this many split points, so at most twice as many chunks.
MAX_SPLIT_POINTS = 2**16

_PRECEDING_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
_CUMULATIVE_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW"
_UNBOUNDED_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"


@dataclass(frozen=True)
class RunningAggregate:
    """An aggregate of non-null values over a key's preceding rows, or all rows if ``whole_key``."""

    function: Literal["sum", "min", "last"]
    value: Sql
    whole_key: bool = False

    def over(self, window: Sql, value: Sql | None = None) -> Sql:
        """Build the window expression for ``value``, which defaults to ``self.value``."""
        null_handling = " IGNORE NULLS" if self.function == "last" else ""
        frame = _UNBOUNDED_FRAME if self.whole_key else _PRECEDING_FRAME
        return f"{self.function}({value or self.value}){null_handling} OVER ({window} {frame})"

    def of_piece(self, order: Sequence[str]) -> Sql:
        """Build the aggregate expression for an entire chunk."""
        if self.function == "last":
            return f"max_by({self.value}, if({self.value} IS NULL, NULL, {struct_of(order)}))"
        return f"{self.function}({self.value})"

    def combine(self, carryover: Sql, local: Sql) -> Sql:
        """Combine the aggregate carried over from other chunks with the chunk-local aggregate."""
        if self.whole_key:
            return carryover
        return {
            "sum": f"coalesce({carryover} + {local}, {carryover}, {local})",
            "min": f"least({carryover}, {local})",
            "last": f"coalesce({local}, {carryover})",
        }[self.function]


def with_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    **columns: RunningAggregate,
) -> DataFrame:
    """Add running aggregates within each key. ``order`` should be unique within a key."""
    unsplit_df, chunked_df = split_skewed_keys(df, keys, order)
    key_window = _window_spec(keys, order)
    result_df = unsplit_df.selectExpr(
        "*", *[f"{agg.over(key_window)} AS {name}" for name, agg in columns.items()]
    )
    if chunked_df is None:
        return result_df

    chunk_keys = [*keys, "_piece"]
    cross_chunk_window = _window_spec(keys, ["_piece"])
    chunk_window = _window_spec(chunk_keys, order)
    chunk_summaries = chunked_df.groupBy(*chunk_keys).agg(
        *[F.expr(f"{agg.of_piece(order)} AS {name}") for name, agg in columns.items()]
    )
    carryover_df = chunk_summaries.selectExpr(
        *chunk_keys,
        *[
            f"{agg.over(cross_chunk_window, name)} AS _carried_{name}"
            for name, agg in columns.items()
        ],
    )
    combined_exprs = [
        f"{agg.combine(f'_carried_{name}', agg.over(chunk_window))} AS {name}"
        for name, agg in columns.items()
    ]
    joined_df = chunked_df.join(F.broadcast(carryover_df), chunk_keys)
    return result_df.unionByName(
        joined_df.selectExpr(*map(quoted, df.columns), *combined_exprs)
    )


def collapse_runs(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], state_cols: Sequence[str]
) -> DataFrame:
    """Collapse each run of a key's consecutive rows with equal ``state_cols`` into one row.

    The result has the keys, a 1-based ``run_no``, ``length``, and three structs of the non-key
    columns: the run's first row (``head``), its last row (``tail``) and the next row
    (``following``, null for the last run). ``order`` must be unique within a key.
    """
    value_cols = [name for name in df.columns if name not in keys]
    unsplit_df, chunked_df = split_skewed_keys(df, keys, order)
    runs = _find_runs_per_group(unsplit_df, keys, order, state_cols, value_cols).drop(
        "_state"
    )
    if chunked_df is None:
        return runs
    partial_runs = materialize(
        _find_runs_per_group(
            chunked_df, [*keys, "_piece"], order, state_cols, value_cols
        )
    )
    return runs.unionByName(_merge_partial_runs(partial_runs, keys))


def split_skewed_keys(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> tuple[DataFrame, DataFrame | None]:
    """Return the rows of unsplit keys, and the rows of split keys with a ``_piece`` chunk index.

    The second result is None if the entire input fits in one chunk.
    """
    chunk_size = int(
        df.sparkSession.conf.get(CHUNK_ROWS_SETTING, str(DEFAULT_CHUNK_ROWS))
    )
    df, row_count = materialize_counting(df)
    if row_count <= chunk_size:
        return df, None

    sample_interval = max(chunk_size, 2 * row_count // MAX_SPLIT_POINTS)
    split_limit = min(MAX_SPLIT_POINTS, 2 * row_count // sample_interval + 16)
    sort_key = struct_of(order)
    sample_hash = f"xxhash64({listed([*keys, *order])})"
    # Only the split points are sampled and limited. Every row ends up in one of the two results.
    split_points = F.broadcast(
        df.filter(f"pmod({sample_hash}, {sample_interval}) = 0")
        .selectExpr(*keys, f"{sort_key} AS _cut", f"{sample_hash} AS _draw")
        .orderBy("_draw", *keys, "_cut")
        .limit(split_limit)
        .groupBy(*keys)
        .agg(F.expr("sort_array(collect_list(_cut)) AS _cuts"))
    )
    # Binary search for the number of split points at or before the row. Using plain projections
    # lets Spark compile it with the join and avoids copying the split point array into each row.
    chunked_df = df.join(split_points, list(keys)).selectExpr("*", "0 AS _piece")
    for step in (2**bit for bit in reversed(range(split_limit.bit_length()))):
        reached_split = f"get(_cuts, _piece + {step - 1}) <= {sort_key}"
        chunked_df = chunked_df.withColumn(
            "_piece", F.expr(f"_piece + if({reached_split}, {step}, 0)")
        )
    return df.join(split_points, list(keys), "left_anti"), chunked_df.drop("_cuts")


def _find_runs_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order: Sequence[str],
    state_cols: Sequence[str],
    value_cols: Sequence[str],
) -> DataFrame:
    """Find the runs in each group. Only each run's first and last rows reach the second window."""
    window = _window_spec(group_cols, order)
    row_struct = struct_of(value_cols)
    state_struct = struct_of(state_cols)
    boundaries_df = df.selectExpr(
        *group_cols,
        *order,
        f"{row_struct} AS _row",
        f"{state_struct} AS _state",
        f"lead({row_struct}) OVER ({window}) AS _next",
        f"count(*) OVER ({window} {_CUMULATIVE_FRAME}) AS _position",
        f"NOT {state_struct} <=> lag({state_struct}) OVER ({window}) AS _opens",
        f"NOT {state_struct} <=> lead({state_struct}) OVER ({window}) AS _closes",
    ).filter("_opens OR _closes")
    end_struct = "struct(_row, _next, _position)"
    return (
        boundaries_df.selectExpr(
            "*",
            f"count_if(_opens) OVER ({window} {_CUMULATIVE_FRAME}) AS run_no",
            f"if(_closes, {end_struct}, lead({end_struct}) OVER ({window})) AS _end",
        )
        .filter("_opens")
        .selectExpr(
            *group_cols,
            "_state",
            "run_no",
            "_end._position - _position + 1 AS length",
            "_row AS head",
            "_end._row AS tail",
            "_end._next AS following",
        )
    )


def _merge_partial_runs(partial_runs: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Renumber runs sequentially across chunks and merge those that span a chunk boundary."""
    chunk_keys = [*keys, "_piece"]
    window = _window_spec(keys, ["_piece"])
    offsets = (
        partial_runs.groupBy(*chunk_keys)
        .agg(
            F.expr("max(run_no) AS _runs"),
            F.expr("min_by(struct(_state, head), run_no) AS _first"),
            F.expr("max_by(_state, run_no) AS _last_state"),
        )
        .selectExpr(
            "*",
            f"int(_first._state <=> lag(_last_state) OVER ({window})) AS _continues",
        )
        .selectExpr(
            *chunk_keys,
            f"sum(_runs - _continues) OVER ({window} {_CUMULATIVE_FRAME}) - _runs AS _offset",
            f"lead(_first.head) OVER ({window}) AS _next_head",
        )
    )
    return (
        partial_runs.join(F.broadcast(offsets), chunk_keys)
        .groupBy(*keys, F.expr("run_no + _offset AS run_no"))
        .agg(
            F.expr("sum(length) AS length"),
            F.expr("min_by(head, _piece) AS head"),
            F.expr("max_by(tail, _piece) AS tail"),
            F.expr("max_by(coalesce(following, _next_head), _piece) AS following"),
        )
    )


def _window_spec(partition_cols: Sequence[str], order: Sequence[str]) -> Sql:
    return f"PARTITION BY {listed(partition_cols)} ORDER BY {listed(order)}"
