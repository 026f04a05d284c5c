"""Intermediate results, kept in the shared folder that ``spark.checkpoint.dir`` names.

They are written as Parquet, so they survive the loss of any executor, end the lineage of iterative
jobs, and give Spark true sizes when it chooses between a broadcast and a shuffle.
"""

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from ticketmill.functions.quoting import Sql
from ticketmill.sources.files import Location

_NARROW_ROWS_PER_TASK = 200_000


class _ScratchDir(Location):
    """A temporary directory for one result. This package never deletes any other kind of path."""

    def __init__(self, spark: SparkSession):
        super().__init__(spark, new_scratch_path(spark, "step"))
        self._system.mkdirs(self._path)
        self._system.deleteOnExit(self._path)

    def remove(self) -> None:
        """Delete the directory immediately instead of on application exit."""
        self._system.cancelDeleteOnExit(self._path)
        self._system.delete(self._path, True)


_temporary_dirs: ContextVar[list[_ScratchDir]] = ContextVar("short_lived")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path accessible to all executors."""
    return f"{_get_scratch_root(spark).rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


def create_app_temp_dir(spark: SparkSession) -> str:
    """Create an empty directory that is deleted on application exit."""
    return _ScratchDir(spark).path


def coalesce_for_row_count(df: DataFrame, row_count: int) -> DataFrame:
    """Coalesce a DataFrame of narrow rows based on its approximate input ``row_count``.

    A session tuned for large tables would otherwise write a small result as many small files.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return df.coalesce(max(parallelism, row_count // _NARROW_ROWS_PER_TASK))


def materialize(df: DataFrame, **parquet_options: object) -> DataFrame:
    """Write ``df`` to Parquet and read it back. By default, the files last until application exit."""
    spark = df.sparkSession
    scratch_dir = _ScratchDir(spark)
    _temporary_dirs.get([]).append(scratch_dir)
    df.write.options(**parquet_options).parquet(scratch_dir.path, mode="append")
    return spark.read.schema(df.schema).parquet(scratch_dir.path)


def materialize_counting(
    df: DataFrame, condition: Sql = "true"
) -> tuple[DataFrame, int]:
    """Materialize ``df`` and count the rows matching ``condition`` in a single pass."""
    df, observation = observe_counts(df, matching=condition)
    return materialize(df), observation.get["matching"]


@contextmanager
def short_lived() -> Iterator[None]:
    """Delete all results materialized within this context on exit."""
    scratch_dirs = []
    token = _temporary_dirs.set(scratch_dirs)
    try:
        yield
    finally:
        _temporary_dirs.reset(token)
        for scratch_dir in scratch_dirs:
            scratch_dir.remove()


def chain_steps(
    df: DataFrame, steps: Iterable[Callable[[DataFrame], DataFrame]]
) -> DataFrame:
    """Apply the steps in order, materializing each result and then deleting the previous one."""
    spark, previous_dir = df.sparkSession, None
    for step in steps:
        scratch_dir = _ScratchDir(spark)
        with short_lived():
            step(df).write.parquet(scratch_dir.path, mode="append")
        if previous_dir:
            previous_dir.remove()
        df = spark.read.parquet(scratch_dir.path)
        previous_dir = scratch_dir
    return df


def observe_counts(df: DataFrame, **conditions: Sql) -> tuple[DataFrame, Observation]:
    """Count the rows matching each condition while the returned DataFrame is being written."""
    return observe_metrics(
        df, **{name: f"count_if({expr})" for name, expr in conditions.items()}
    )


def observe_metrics(df: DataFrame, **aggregates: Sql) -> tuple[DataFrame, Observation]:
    """Collect aggregate metrics while the returned DataFrame is being written."""
    observation = Observation()
    metrics = [
        F.expr(f"{aggregate} AS {name}") for name, aggregate in aggregates.items()
    ]
    return df.observe(observation, *metrics), observation


def _get_scratch_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors can reach."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="ticketmill-"))
    return sc.getCheckpointDir()
