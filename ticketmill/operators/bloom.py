"""Prefilter rows at scan time with a Bloom filter when the key set is too large to broadcast.

The keys are stored in a blocked Bloom filter: one hash selects a block of eight 64-bit words, and a
second selects one bit in each word. With one row per block, the filter is built by an aggregation
and applied by a broadcast join, both in generated code. It uses 1.5 bytes per key.
"""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticketmill.functions.quoting import Sql, quoted

# Caps the broadcast bitset at 64 MB, which is enough for 44 million keys.
MAX_BLOCKS = 2**20

_WORDS_PER_BLOCK = 8
_BITS_PER_KEY = 12


def apply_bloom_filter(
    df: DataFrame, keys: DataFrame, key: str, count: int
) -> DataFrame:
    """Keep all rows whose ``key`` is in ``keys``, with a false positive rate of about 0.5%.

    ``df`` is not shuffled. ``count``, the approximate number of distinct keys, sizes the filter.
    The false positive rate rises if it is too low or exceeds the capacity of ``MAX_BLOCKS``.
    """
    num_blocks = min(
        max(1, math.ceil(count * _BITS_PER_KEY / (64 * _WORDS_PER_BLOCK))), MAX_BLOCKS
    )
    # Cast both sides to one type, since equal numbers of different types can hash differently.
    key_expr = f"try_cast({quoted(key)} AS {df.schema[key].dataType.simpleString()})"
    hashes = (
        f"pmod(xxhash64({key_expr}), {num_blocks}) AS _block",
        f"xxhash64({key_expr}, 1) AS _bits",
    )
    words = [
        F.expr(f"bit_or({_bit_mask(word)}) AS _word{word}")
        for word in range(_WORDS_PER_BLOCK)
    ]
    bloom_df = (
        keys.selectExpr(*hashes).groupBy(F.col("_block").alias("_filled")).agg(*words)
    )
    all_bits_set = " AND ".join(
        f"(_word{word} & {_bit_mask(word)}) <> 0" for word in range(_WORDS_PER_BLOCK)
    )
    return (
        df.selectExpr("*", *hashes)
        .join(
            F.broadcast(bloom_df),
            F.expr(f"_block = _filled AND {all_bits_set}"),
            "left_semi",
        )
        .drop("_block", "_bits")
    )


def _bit_mask(word: int) -> Sql:
    return f"shiftleft(1L, int(shiftright(_bits, {6 * word}) & 63))"
