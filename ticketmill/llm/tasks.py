"""Helpers for running vectorized code in Spark tasks and materializing the results."""

import gc
import io
import zipfile
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from functools import partial
from itertools import groupby
from operator import itemgetter
from pathlib import Path
from weakref import WeakSet

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ticketmill.llm.ragged import chunk_bounds
from ticketmill.scratch import create_app_temp_dir, materialize
from ticketmill.session import temporary_settings
from ticketmill.sources.files import Location

# Output columns by name, as Arrow arrays, numpy arrays or lists.
Columns = Mapping[str, object]

TEXT_EXPR = "make_valid_utf8(coalesce(text, ''))"
TEXT_BATCH_BYTES = 4 * 2**20

# Rows can be megabytes in size, so the Parquet writer must check its buffer size frequently.
LARGE_ROW_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": 1,
    "parquet.block.size": 8 * 2**20,
    "parquet.page.size.row.check.min": 1,
    "parquet.page.size.row.check.max": 100,
}

_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_contexts_with_package = WeakSet()


def select_texts(documents: DataFrame, *extra_exprs: str) -> DataFrame:
    """Select ``doc_id`` as a long, ``text`` with nulls as empty strings, and ``extra_exprs``."""
    return documents.selectExpr(
        "bigint(doc_id) AS doc_id", f"{TEXT_EXPR} AS text", *extra_exprs
    )


def get_parallelism(df: DataFrame) -> int:
    """Return the default parallelism, used as the number of tasks that can run concurrently."""
    return df.sparkSession.sparkContext.defaultParallelism


def stage(df: DataFrame) -> DataFrame:
    """Materialize ``df`` to the shared directory and let Spark clean up upstream shuffle files."""
    with temporary_settings(df.sparkSession, {_SHUFFLE_CLEANUP_SETTING: "true"}):
        return materialize(df, **LARGE_ROW_OPTIONS)


def stage_in_small_batches(df: DataFrame) -> DataFrame:
    """Run ``stage`` with small Arrow input batches, for tasks that need memory for other data."""
    with temporary_settings(
        df.sparkSession, {_BATCH_BYTES_SETTING: str(TEXT_BATCH_BYTES)}
    ):
        return stage(df)


def map_partitions(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Map each partition's batches to any number of output batches with ``schema``."""
    to_record_batch = _prepare_tasks(df.sparkSession, schema)
    return df.mapInArrow(lambda batches: map(to_record_batch, func(batches)), schema)


def map_batches(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Columns],
    schema: str,
    sized_by: str = "text",
    batch_bytes: int = TEXT_BATCH_BYTES,
) -> DataFrame:
    """Apply ``func`` to batches with at most ``batch_bytes`` in ``sized_by``, plus one row."""
    split_batches = partial(cut_batches, sized_by=sized_by, batch_bytes=batch_bytes)
    return map_partitions(df, lambda batches: map(func, split_batches(batches)), schema)


def cut_batches(
    batches: Iterable[pa.RecordBatch], batch_bytes: int, sized_by: str = "text"
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices with at most ``batch_bytes`` in ``sized_by``, plus one row."""
    for batch in batches:
        sizes = pc.binary_length(batch[sized_by]).to_numpy()
        for start, end in chunk_bounds(sizes, batch_bytes):
            yield batch.slice(start, end - start)


def map_groups(
    df: DataFrame,
    keys: Sequence[str],
    func: Callable[[pa.RecordBatch], Columns],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to each group as a single batch. The caller must limit the group size."""
    to_record_batch = _prepare_tasks(df.sparkSession, schema)

    def process_group(group):
        return pa.Table.from_batches(
            [to_record_batch(func(pa.concat_batches(group.to_batches())))]
        )

    return df.groupBy(*keys).applyInArrow(process_group, schema)


def stream_groups(
    df: DataFrame,
    keys: Sequence[str],
    func: Callable[[object, Iterator[dict]], Iterable[Columns]],
    schema: str,
    order: Sequence[str] = (),
) -> DataFrame:
    """Call ``func`` with each group's key and row iterator. Suits groups of a few large rows."""

    def process_partition(batches):
        configure_memory_reuse()
        for key, group in groupby(iter_rows(batches), itemgetter(*keys)):
            yield from func(key, group)

    partitioned_df = df.repartition(*keys).sortWithinPartitions(*keys, *order)
    return map_partitions(partitioned_df, process_partition, schema)


def configure_memory_reuse() -> None:
    """Configure the worker to reuse memory for large, short-lived arrays, avoiding page faults."""
    np._core.multiarray._set_madvise_hugepage(False)
    # After freeing a block of this size, glibc stops returning smaller blocks to the OS.
    np.empty(12 * 2**20, np.uint8)
    # Arrow has its own pool, which may still hold a lot of unused memory from earlier tasks.
    pa.default_memory_pool().release_unused()
    # Spark runs garbage collection after every task; freeze so it skips the loaded modules.
    if not gc.get_freeze_count():
        gc.freeze()


def iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    """Yield the rows of the batches as dictionaries, converting one at a time."""
    for batch in batches:
        for index in range(batch.num_rows):
            yield batch.slice(index, 1).to_pylist()[0]


def _prepare_tasks(
    spark: SparkSession, schema: str
) -> Callable[[Columns], pa.RecordBatch]:
    """Ship the package to executors and return a function that converts task output to Arrow."""
    _ship_package(spark)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return lambda columns: pa.record_batch(
        [_to_arrow_array(columns[field.name], field.type) for field in arrow_schema],
        schema=arrow_schema,
    )


def _to_arrow_array(values: object, data_type: pa.DataType) -> pa.Array:
    if isinstance(values, np.ndarray):
        values = pa.array(values)
    return (
        values.cast(data_type)
        if isinstance(values, pa.Array)
        else pa.array(values, data_type)
    )


def _ship_package(spark: SparkSession) -> None:
    if spark.sparkContext in _contexts_with_package:
        return
    package_dir = Path(__file__).parents[1]
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for module in package_dir.rglob("*.py"):
            archive.writestr(
                module.relative_to(package_dir.parent).as_posix(), module.read_bytes()
            )
    path = f"{create_app_temp_dir(spark)}/{package_dir.name}-tasks.zip"
    Location(spark, path).publish(buffer.getvalue())
    spark.sparkContext.addPyFile(path)
    _contexts_with_package.add(spark.sparkContext)
