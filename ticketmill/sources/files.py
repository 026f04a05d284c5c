"""File system utilities for operations that Spark's readers and writers do not cover."""

import json
import logging
import posixpath
import uuid
from datetime import datetime, timezone

from pyspark.sql import SparkSession

log = logging.getLogger(__name__)


class Location:
    """A path on any Hadoop-compatible file system."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path
        self._jvm = spark._jvm
        self._new_path = getattr(self._jvm, "org.apache.hadoop.fs.Path")
        self._path = self._new_path(path)
        self._system = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    @property
    def uri(self) -> str:
        """The fully qualified URI, including the file system scheme."""
        return self._system.makeQualified(self._path).toString()

    def exists(self) -> bool:
        """Return whether a file or directory exists at the path."""
        return self._system.exists(self._path)

    def is_file(self) -> bool:
        """Return whether the path is a regular file."""
        return self._system.isFile(self._path)

    def last_match(self) -> str | None:
        """Return the last path in sort order that matches this glob pattern, or None."""
        matches = self._system.globStatus(self._path)
        return matches[-1].getPath().toString() if matches else None

    def read_json(self) -> dict:
        """Read and parse a small JSON file."""
        stream = self._system.open(self._path)
        try:
            io_utils = getattr(self._jvm, "org.apache.commons.io.IOUtils")
            return json.loads(io_utils.toString(stream, "UTF-8"))
        finally:
            stream.close()

    def publish_json(self, content: dict) -> None:
        """Serialize ``content`` to JSON and write it atomically with ``publish``."""
        self.publish(json.dumps(content, default=str).encode())

    def publish(self, content: bytes) -> None:
        """Create a small file atomically, failing if it already exists."""
        temp_path = self._new_path(self._path.getParent(), f".{uuid.uuid4().hex}.draft")
        stream = self._system.create(temp_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        if self.exists() or not self._system.rename(temp_path, self._path):
            raise FileExistsError(f"Another job has written {self.path}.")


def write_report(
    spark: SparkSession, output_dir: str, job: str, **metrics: object
) -> None:
    """Log a run's metrics and write them to a JSON file under ``output_dir/reports``."""
    log.info("%s: %s", job, json.dumps(metrics, default=str))
    filename = f"{job}-{datetime.now(timezone.utc):%Y%m%dT%H%M%S.%f}.json"
    Location(spark, posixpath.join(output_dir, "reports", filename)).publish_json(
        metrics
    )
