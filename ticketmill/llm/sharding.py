"""Split documents, ordered by id, into contiguous shards of nearly equal size.

Documents are range-partitioned so that each range can be sorted by one task. A prefix sum over the
range totals gives each range's offset, and a running sum within the range then gives every document
its global byte offset. Shard boundaries are evenly spaced over the total bytes. Only built-in
expressions are used, and the texts are shuffled once.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ticketmill.functions.quoting import Sql, quoted
from ticketmill.llm.tasks import get_parallelism, stage
from ticketmill.scratch import materialize, observe_metrics

# Bytes per row in addition to the text, such as its id and length.
ROW_OVERHEAD = 16
# These limit the size of the two broadcast tables: one row per shard and one row per range.
MAX_SHARDS = 2**20
_MAX_RANGES = 2**17

_ADDED_COLUMNS = ("size", "start", "slot", "shard")
_SAMPLES_PER_RANGE = 16


def assign_shards(
    documents: DataFrame,
    num_shards: int,
    row_overhead: int = ROW_OVERHEAD,
    range_bytes: int = 32 * 2**20,
) -> DataFrame:
    """Add ``size``, ``start``, ``slot`` and ``shard`` columns to the documents.

    ``size`` is the text's byte length plus ``row_overhead``, and ``start`` is the total size of all
    preceding rows. A row is assigned to the shard containing its midpoint, so no shard deviates
    from its target size by more than the largest row. A very long text is not split and may leave
    adjacent shards empty. ``slot`` is the zero-based row index within the shard.

    A null text counts as zero bytes and stays null. Null ids sort first, rows with the same id are
    ordered by a hash of their text, and duplicate rows each get a slot. Other columns pass through,
    unless they share a name with one of the four new columns, which replace them. Empty input
    returns no rows. ``range_bytes`` is the target number of bytes sorted per task; like the input
    partitioning, it does not affect the result.
    """
    if not 0 < num_shards <= MAX_SHARDS or row_overhead < 1:
        raise ValueError(
            f"Expected 1 to {MAX_SHARDS} shards and a positive row overhead."
        )
    keyed_df = documents.selectExpr(
        "struct(*) AS document",
        f"coalesce(octet_length(text), 0) + {row_overhead}L AS size",
        "struct(doc_id, xxhash64(text) AS digest, octet_length(text) AS bytes) AS key",
    )
    ranges = _KeyRanges(keyed_df, range_bytes)
    if ranges.have_equal_cuts:
        # Duplicates of one row span entire ranges. Add a materialized unique id as a tiebreaker.
        unique_key = F.expr("struct(key, monotonically_increasing_id() AS copy)")
        keyed_df = stage(keyed_df.withColumn("key", unique_key))
        ranges = _KeyRanges(keyed_df, range_bytes)

    shard_expr = _midpoint_shard_expr(num_shards, ranges.total_bytes)
    first_ranks = (
        ranges.locate(ranges.sizes)
        .selectExpr("rank", shard_expr)
        .groupBy("shard")
        .agg(F.min("rank").alias("first_rank"))
    )
    passthrough_cols = [
        f"document.{quoted(name)}"
        for name in documents.columns
        if name.lower() not in _ADDED_COLUMNS
    ]
    return (
        ranges.locate(keyed_df)
        .selectExpr("*", shard_expr)
        .join(F.broadcast(first_ranks), "shard")
        .selectExpr(
            *passthrough_cols, "size", "start", "rank - first_rank AS slot", "shard"
        )
    )


def write_shards(
    documents: DataFrame, path: str, num_shards: int, row_overhead: int = ROW_OVERHEAD
) -> DataFrame:
    """Write the output of ``assign_shards`` to a new ``path`` and read it back.

    Each shard is a ``shard=<number>`` partition directory of Parquet files, each sorted by slot.
    """
    sharded_df = assign_shards(documents, num_shards, row_overhead)
    sharded_df.sortWithinPartitions("shard", "slot").write.parquet(
        path, partitionBy="shard"
    )
    return documents.sparkSession.read.schema(sharded_df.schema).parquet(path)


def build_shard_manifest(sharded_df: DataFrame) -> DataFrame:
    """Return the row count, byte offset, byte size and id range of each non-empty shard."""
    return sharded_df.groupBy("shard").agg(
        F.expr("count(*) AS rows"),
        F.expr("min(start) AS start"),
        F.expr("sum(size) AS size"),
        F.expr("min(doc_id) AS first_doc_id"),
        F.expr("max(doc_id) AS last_doc_id"),
    )


class _KeyRanges:
    """Range partitions over ``key``, with the byte and row offset of each range."""

    def __init__(self, df: DataFrame, range_bytes: int):
        sizes, observation = observe_metrics(
            df.select("key", "size"), total="coalesce(sum(size), 1)"
        )
        self.sizes = materialize(sizes)
        self.total_bytes = observation.get["total"]
        target_ranges = max(
            get_parallelism(df), math.ceil(self.total_bytes / range_bytes)
        )
        self._cuts = materialize(self._draw_cuts(min(target_ranges, _MAX_RANGES)))
        self._count, self.have_equal_cuts = self._cuts.selectExpr(
            "size(cuts) + 1",
            "size(filter(cuts, (cut, n) -> cut = get(cuts, n + 1))) > 0",
        ).first()

        running_window = "OVER (ORDER BY range)"
        by_range = self._with_range(self.sizes).groupBy("range")
        self._beginnings = materialize(
            by_range.agg(
                F.expr("sum(size) AS bytes"), F.expr("count(*) AS rows")
            ).selectExpr(
                "range",
                f"sum(bytes) {running_window} - bytes AS bytes_before",
                f"sum(rows) {running_window} - rows AS rows_before",
            )
        )

    def locate(self, df: DataFrame) -> DataFrame:
        """Add each row's global byte offset as ``start`` and its zero-based index as ``rank``."""
        running_window = (
            "OVER (PARTITION BY range ORDER BY key ROWS UNBOUNDED PRECEDING)"
        )
        return (
            self._with_range(df)
            .repartitionById(self._count, "range")
            .selectExpr(
                "*",
                f"sum(size) {running_window} AS bytes",
                f"count(*) {running_window} AS rows",
            )
            .join(F.broadcast(self._beginnings), "range", "left")
            .selectExpr(
                *df.columns,
                "bytes_before + bytes - size AS start",
                "rows_before + rows - 1 AS rank",
            )
        )

    def _draw_cuts(self, num_ranges: int) -> DataFrame:
        """Return one row with the sorted range boundaries, taken from a size-weighted sample."""
        num_samples = num_ranges * _SAMPLES_PER_RANGE
        step = _SAMPLES_PER_RANGE
        sample_df = self.sizes.filter(
            f"rand(0) * {self.total_bytes} < size * {num_samples}"
        )
        boundaries_expr = f"filter(sort_array(collect_list(key)), (cut, n) -> n > 0 AND n % {step} = 0)"
        return sample_df.limit(2 * num_samples).selectExpr(f"{boundaries_expr} AS cuts")

    def _with_range(self, df: DataFrame) -> DataFrame:
        """Add ``range``, the number of boundaries at or before each key, using binary search."""
        df = df.withColumn("range", F.lit(0))
        for bit in reversed(range((self._count - 1).bit_length())):
            df = df.withColumn("range", self._after_step(2**bit))
        return df

    def _after_step(self, step: int) -> Column:
        candidate_range = F.col("range") + step
        should_advance = F.get(self._cuts.scalar(), candidate_range - 1) <= F.col("key")
        return F.when(should_advance, candidate_range).otherwise(F.col("range"))


def _midpoint_shard_expr(num_shards: int, total_bytes: int) -> Sql:
    # Use a decimal because the product can overflow 64 bits.
    doubled_midpoint = "CAST(2 * start + size AS DECIMAL(20))"
    return f"int({doubled_midpoint} * {num_shards} DIV {2 * total_bytes}L) AS shard"
