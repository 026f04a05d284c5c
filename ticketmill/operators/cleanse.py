"""Helpers to clean, project and union DataFrames."""

from collections.abc import Callable, Iterable, Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from ticketmill.functions import missing
from ticketmill.functions.quoting import Sql, quoted


def convert(
    rows: DataFrame, names: Iterable[str], conversion: Callable[[Sql], Sql]
) -> DataFrame:
    """Replace each named column with the result of applying ``conversion`` to it."""
    return rows.withColumns({name: F.expr(conversion(quoted(name))) for name in names})


def project(rows: DataFrame, columns: Mapping[str, Sql]) -> DataFrame:
    """Select only the given columns, in mapping order. Fails if an input column is missing."""
    return rows.selectExpr(
        *[f"{expr} AS {quoted(name)}" for name, expr in columns.items()]
    )


def keep_identified(rows: DataFrame, key: str) -> DataFrame:
    """Drop the rows whose key is null, 0 or empty."""
    is_string = isinstance(rows.schema[key].dataType, StringType)
    return rows.filter(
        f"{quoted(key)} <> ''" if is_string else missing.is_valid_id(quoted(key))
    )


def fill_by_type(rows: DataFrame, names: Iterable[str] | None = None) -> DataFrame:
    """Fill missing numbers with 0 and missing strings with ``""``; other types keep their nulls."""
    subset = None if names is None else [quoted(name) for name in names]
    return rows.na.fill(0, subset).na.fill("", subset)


def nans_to_null(rows: DataFrame) -> DataFrame:
    """Replace NaN with null in all floating-point columns for database compatibility."""
    float_columns = [
        name for name, dtype in rows.dtypes if dtype in ("float", "double")
    ]
    return convert(rows, float_columns, missing.nan_to_null)


def union_batches(batches: Mapping[str, DataFrame], label: str) -> DataFrame:
    """Union batches by column name, recording each batch's name in the ``label`` column."""
    labelled_dfs = [
        df.select(F.lit(name).alias(label), "*") for name, df in batches.items()
    ]
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True),
        labelled_dfs,
    )
