"""Access to the tables in a data directory.

A table is either a job-managed ``Table`` at ``<name>`` or plain Parquet at ``<name>.parquet``. If
both exist, the managed table supersedes the plain Parquet data and is the only one read.
"""

import posixpath
import re
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from ticketmill.sources.files import Location
from ticketmill.sources.tables import Table

BATCH_BYTES_SETTING = "spark.ticketmill.maxBytesPerTrigger"
DEFAULT_BATCH_BYTES = 256 * 1024**3


def table_exists(spark: SparkSession, data_dir: str, name: str) -> bool:
    """Return whether the table exists as either a managed table or plain Parquet."""
    return (
        Location(spark, _plain_parquet_path(data_dir, name)).exists()
        or Table(spark, data_dir, name).exists
    )


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the managed table's current rows, falling back to plain Parquet."""
    table = Table(spark, data_dir, name)
    return (
        table.read()
        if table.exists
        else spark.read.parquet(_plain_parquet_path(data_dir, name))
    )


def open_table_for_write(spark: SparkSession, data_dir: str, name: str) -> Table:
    """Open a managed table for writing, seeding a new one from plain Parquet if available."""
    table = Table(spark, data_dir, name)
    if table.exists or not table_exists(spark, data_dir, name):
        return table
    return Table(spark, data_dir, name, initial=read_table(spark, data_dir, name))


def stream_table(
    spark: SparkSession, data_dir: str, name: str, schema: str
) -> DataFrame:
    """Stream the files added to the table in size-limited micro-batches.

    For a managed table, only writes committed so far are included; aborted writes never are.
    """
    table = Table(spark, data_dir, name)
    path = _plain_parquet_path(data_dir, name)
    if table.exists:
        path = table.arrivals_pattern
    elif Location(spark, path).is_file():
        # The file stream source requires a directory or glob, so match a single file with a glob.
        path = _plain_parquet_path(data_dir, f"{{{name}}}")
    batch_bytes = spark.conf.get(BATCH_BYTES_SETTING, str(DEFAULT_BATCH_BYTES))
    return (
        spark.readStream.schema(schema)
        .option("maxBytesPerTrigger", batch_bytes)
        .parquet(path)
    )


def list_source_files(df: DataFrame) -> DataFrame:
    """Return ``(path, length, modified)`` for each input file of ``df`` without opening it."""
    paths = [_escape_glob(unquote(uri)) for uri in df.inputFiles()]
    files_df = df.sparkSession.read.load(paths, format="binaryFile")
    return files_df.selectExpr(
        "path", "length", "unix_millis(modificationTime) AS modified"
    )


def read_files(files_df: DataFrame, schema: StructType) -> DataFrame:
    """Read Parquet files from ``list_source_files``. As in any scan, the driver lists them."""
    paths = [_escape_glob(row.path) for row in files_df.select("path").collect()]
    return files_df.sparkSession.read.schema(schema).parquet(*paths)


def _escape_glob(path: str) -> str:
    """Escape glob metacharacters so the path is matched literally."""
    return re.sub(r"[][{}*?\\]", r"\\\g<0>", path)


def _plain_parquet_path(data_dir: str, name: str) -> str:
    return posixpath.join(data_dir, f"{name}.parquet")
