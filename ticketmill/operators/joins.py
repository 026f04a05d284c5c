"""Joins for skewed keys and for tables that are too expensive to shuffle."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticketmill.functions.quoting import Sql, quoted
from ticketmill.operators.bloom import apply_bloom_filter
from ticketmill.scratch import materialize_counting

# About 32 MB as a hash table of longs.
MAX_BROADCAST_KEYS = 1_000_000

# Number of key ranges pushed down to a scan. Parquet tests each against every page's statistics.
_NUM_KEY_RANGES = 16


def salted_join(
    skewed_df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    salt_by: Sql,
    how: str = "inner",
) -> DataFrame:
    """Join ``skewed_df`` to ``lookup_df``, which has few rows per key, using a salted join key.

    Each key's rows are distributed across all shuffle partitions by hashing ``salt_by``. Lookup
    rows are replicated only for the salts their key uses, so rare keys add no overhead.
    ``skewed_df`` is read twice. ``how`` must be ``inner`` or one of the left join types.
    """
    num_salts = int(skewed_df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    salted_df = skewed_df.withColumn(
        "_salt", F.expr(f"pmod(xxhash64({salt_by}), {num_salts})")
    )
    replicated_df = (
        salted_df.select(*keys, "_salt").distinct().join(lookup_df, list(keys))
    )
    return salted_df.join(replicated_df, [*keys, "_salt"], how).drop("_salt")


def filter_by_keys(df: DataFrame, keys_df: DataFrame, keep: bool = True) -> DataFrame:
    """Keep the rows whose key is in ``keys_df``, or exclude them if ``keep=False``.

    ``keys_df`` has one numeric column, named as in ``df``. The keys are counted first: up to
    ``MAX_BROADCAST_KEYS`` are broadcast to avoid shuffling ``df``; larger sets use a shuffle join.
    """
    (key,) = keys_df.columns
    keys_df, key_count = materialize_counting(keys_df)
    if key_count <= MAX_BROADCAST_KEYS:
        keys_df = F.broadcast(keys_df)
    return df.join(
        keys_df, df[key] == keys_df[key], "left_semi" if keep else "left_anti"
    )


def look_up_keys(df: DataFrame, requested_df: DataFrame, key: str) -> DataFrame:
    """Return the rows of a large table ``df`` whose integer ``key`` occurs in ``requested_df``.

    A few range predicates covering the requested keys are pushed down to the scan, enabling data
    skipping if the table is sorted by the key. If there are too many keys to broadcast, a Bloom
    filter is applied at the scan so that little more than the result is shuffled.
    ``requested_df`` is read repeatedly and should be materialized to files.
    """
    key_col = quoted(key)
    keys_df = requested_df.selectExpr(key_col).dropna()
    min_key, max_key = keys_df.selectExpr(f"min({key_col})", f"max({key_col})").first()
    if min_key is None:
        return df.limit(0)
    bucket = F.expr(f"{key_col} DIV {(max_key - min_key) // _NUM_KEY_RANGES + 1}")
    ranges = (
        keys_df.groupBy(bucket)
        .agg(F.min(key_col), F.max(key_col), F.count("*"))
        .collect()
    )
    range_filter = " OR ".join(
        f"{key_col} >= {low} AND {key_col} <= {high}" for _, low, high, _ in ranges
    )
    df = df.filter(range_filter)
    key_count = sum(count for *_, count in ranges)
    if key_count <= MAX_BROADCAST_KEYS:
        return df.join(F.broadcast(keys_df), key, "left_semi")
    return apply_bloom_filter(df, keys_df, key, key_count).join(
        keys_df.distinct(), key, "left_semi"
    )
