"""Select the latest, earliest or top-ranked rows per key. Nulls sort lowest in every ordering."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticketmill.functions.quoting import Sql, listed, quoted, struct_of


def get_latest_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], **aggregates: Sql
) -> DataFrame:
    """Return each key's latest row by ``order``, with optional aggregates over all its rows.

    Implemented as an aggregation, so each task emits one candidate per key regardless of skew, and
    streaming input is supported. Spark cannot prune columns through it, so select before calling.
    """
    return _select_one_per_key("max_by", df, keys, order, aggregates)


def get_earliest_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], **aggregates: Sql
) -> DataFrame:
    """Return each key's earliest row by ``order``. See ``get_latest_per_key``."""
    return _select_one_per_key("min_by", df, keys, order, aggregates)


def get_top_ranked(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the rows with the highest ``order`` for each key, including ties.

    Spark drops each task's lower-ranked rows before the shuffle.
    """
    order_desc = ", ".join(f"{quoted(name)} DESC" for name in order)
    rank_expr = (
        f"rank() OVER (PARTITION BY {listed(keys)} ORDER BY {order_desc}) AS _rank"
    )
    return df.selectExpr("*", rank_expr).filter("_rank = 1").drop("_rank")


def _select_one_per_key(
    agg_function: str,
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    aggregates: dict[str, Sql],
) -> DataFrame:
    value_cols = [name for name in df.columns if name not in keys]
    selected_row = F.expr(
        f"{agg_function}({struct_of(value_cols)}, {struct_of(order)}) AS _chosen"
    )
    extra_aggs = [
        F.expr(f"{aggregate} AS {name}") for name, aggregate in aggregates.items()
    ]
    key_cols = [quoted(key) for key in keys]
    aggregated_df = df.groupBy(*key_cols).agg(selected_row, *extra_aggs)
    return aggregated_df.selectExpr(*key_cols, "_chosen.*", *aggregates)
