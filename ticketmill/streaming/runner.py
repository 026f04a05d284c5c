"""Write streaming micro-batches to tables with exactly-once semantics."""

import posixpath
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketmill.functions.quoting import Sql
from ticketmill.scratch import materialize, short_lived
from ticketmill.sources.tables import Table

# Applies a micro-batch to a table in a single commit, which records the given progress.
Sink = Callable[[Table, DataFrame, Mapping], None]

# State is never evicted, so store it on disk and use changelog checkpointing. User settings take
# precedence.
_STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def run_stream(
    stream: DataFrame, sinks: Mapping[Table, Sink], read_repeatedly: bool = False
) -> None:
    """Write all available input to each table's sink, checkpointing under the first table's path.

    On restart, Spark replays the unfinished micro-batch. Each table records its last batch ID, so
    tables that already committed the batch are skipped. Set ``read_repeatedly`` if a sink reads
    its batch more than once.
    """
    checkpoint = posixpath.join(next(iter(sinks)).path, "_checkpoint")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        last_batch_ids = {table: table.progress.get("batch_id", -1) for table in sinks}
        if max(last_batch_ids.values()) > batch_id:
            raise RuntimeError(
                f"The tables are ahead of the checkpoint in {checkpoint}."
            )
        pending = [table for table in sinks if last_batch_ids[table] < batch_id]
        with short_lived():
            # Evaluating a batch commits its state, which must happen even if no sink is pending.
            if read_repeatedly or len(sinks) > 1 or not pending:
                batch_df = materialize(batch_df)
            for table in pending:
                sinks[table](table, batch_df, {"batch_id": batch_id})

    writer = (
        stream.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .foreachBatch(process_batch)
    )
    with _apply_state_defaults(stream.sparkSession):
        query = writer.start()
    query.awaitTermination()

    # No batch runs until the first file arrives, so create empty tables for readers.
    for table, sink in sinks.items():
        if not table.exists:
            sink(table, stream.sparkSession.createDataFrame([], stream.schema), {})


def deduplicate_stream(stream: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Emit each key only in its first micro-batch, with the minimum of each non-key column.

    Unlike streaming ``dropDuplicates``, an aggregation deduplicates before the shuffle, so a row
    redelivered millions of times does not cause skew. ``current_timestamp`` is constant within a
    micro-batch, even on replay, so a key is new if it has only one distinct arrival timestamp.
    """
    value_cols = [name for name in stream.columns if name not in keys]
    return (
        stream.withColumn("_arrived", F.current_timestamp())
        .groupBy(*keys)
        .agg(
            F.expr("min(_arrived) = max(_arrived) AS _is_new"),
            *[F.min(name).alias(name) for name in value_cols],
        )
        .filter("_is_new")
        .drop("_is_new")
    )


def make_aggregate_sink(keys: Sequence[str], **agg_exprs: Sql) -> Sink:
    """Create a sink that unions each batch with a small summary table and re-aggregates it."""
    aggregates = [F.expr(f"{expr} AS {name}") for name, expr in agg_exprs.items()]

    def sink(table: Table, batch_df: DataFrame, progress: Mapping) -> None:
        combined = table.read().unionByName(batch_df) if table.exists else batch_df
        table.replace(combined.groupBy(*keys).agg(*aggregates), progress)

    return sink


@contextmanager
def _apply_state_defaults(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply defaults for unset session configs so a query can copy them at startup."""
    defaults = dict(_STATE_DEFAULTS)
    if spark.sparkContext.master.startswith("local"):
        # Each partition opens a state store and is never coalesced; 200 would overload one machine.
        defaults["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    unset = [name for name in defaults if spark.conf.get(name, None) is None]
    for name in unset:
        spark.conf.set(name, defaults[name])
    try:
        yield
    finally:
        for name in unset:
            spark.conf.unset(name)
