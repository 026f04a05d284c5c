"""Output tables with atomic commits.

Spark's overwrite mode deletes the old files first, and its append mode exposes partial writes after
a crash. Here each write goes to a new directory, then a numbered manifest in ``_commits`` lists the
directories that make up the table. A write is invisible to readers until its manifest exists.
Files are never overwritten or deleted. Each table supports one writer at a time.
"""

import posixpath
import uuid
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from ticketmill.operators import merge
from ticketmill.operators.latest import get_top_ranked
from ticketmill.scratch import materialize, short_lived
from ticketmill.sources.files import Location

# Pending upserts are merged on read, so the table is compacted once this many accumulate.
MAX_PENDING_UPSERTS = 16
# Every commit lists the directories that added rows. Above this limit, compaction replaces the list
# with the compacted directory, and streaming readers receive the table's rows again.
MAX_ARRIVALS = 1024


@dataclass(frozen=True)
class _Commit:
    number: int = 0
    schema: dict = field(default_factory=dict)
    file_format: str = "parquet"
    parts: list[str] = field(default_factory=list)
    upserts: list[str] = field(default_factory=list)
    # Directories that added rows since the table was last replaced.
    arrivals: list[str] = field(default_factory=list)
    keys: list[str] = field(default_factory=list)
    version: list[str] = field(default_factory=list)
    progress: dict = field(default_factory=dict)


class Table:
    """A table stored at ``folder/name``.

    Before the first write, reads return the ``initial`` rows, if provided.

    Writes take an optional ``progress`` mapping, such as the last day or micro-batch loaded. It is
    committed atomically with the rows, so a restarted job can resume exactly where it stopped.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        name: str,
        initial: DataFrame | None = None,
        file_format: str = "parquet",
    ):
        self.spark = spark
        self.path = posixpath.join(folder, name)
        self._initial = initial
        latest = Location(spark, f"{self.path}/_commits/*.json").last_match()
        manifest = (
            Location(spark, latest).read_json()
            if latest
            else {"file_format": file_format}
        )
        self._commit = _Commit(**manifest)

    @property
    def exists(self) -> bool:
        """Whether any write has been committed."""
        return self._commit.number > 0

    @property
    def arrivals_pattern(self) -> str:
        """Glob pattern matching the directories where committed writes added rows."""
        return f"{self.path}/{{{','.join(self._arrivals())}}}"

    @property
    def progress(self) -> Mapping:
        """Progress metadata accumulated from all committed writes."""
        return self._commit.progress

    def read(self) -> DataFrame:
        """Return a snapshot of the table. Later writes do not affect the returned DataFrame."""
        if not self.exists:
            if self._initial is None:
                raise FileNotFoundError(f"Nothing has been written to {self.path}.")
            return self._initial
        commit = self._commit
        base_df = self._scan(commit.parts)
        if not commit.upserts:
            return base_df
        return merge.upsert(
            base_df, self._pending_changes(), commit.keys, commit.version
        )

    def replace(
        self,
        df: DataFrame,
        progress: Mapping | None = None,
        partition_by: str | None = None,
    ) -> None:
        """Replace the table's contents with ``df``. Partitioned tables support no other writes."""
        part = self._write(df, partition_by)
        schema = df.schema.jsonValue()
        self._publish(
            progress, schema=schema, parts=[part], upserts=[], arrivals=[part]
        )

    def append(self, df: DataFrame, progress: Mapping | None = None) -> None:
        """Append ``df`` to the table."""
        if not self.exists and self._initial is not None:
            df = self._initial.unionByName(df, allowMissingColumns=True)
        if self._commit.upserts:
            self.compact()
        schema = self._schema_with(df)
        part = self._write(df)
        parts = [*self._commit.parts, part]
        self._publish(
            progress, schema=schema, parts=parts, arrivals=self._arrivals(part)
        )

    def append_new(
        self, df: DataFrame, key: str, progress: Mapping | None = None
    ) -> None:
        """Append only the rows whose ``key`` is not already in the table."""
        if self.exists or self._initial is not None:
            # A key range filter lets Parquet skip historical data when keys increase over time.
            min_key, max_key = df.selectExpr(f"min({key})", f"max({key})").first()
            existing = self.read().select(key)
            df = df.join(
                existing.filter(existing[key].between(min_key, max_key)),
                key,
                "left_anti",
            )
        self.append(df, progress)

    def upsert(
        self,
        changes: DataFrame,
        keys: Sequence[str],
        version: Sequence[str] = (),
        progress: Mapping | None = None,
    ) -> None:
        """Apply ``merge.upsert`` to the table. If it already exists, only the changes are written.

        Files are sorted by the keys so that key lookups can skip most of each file.
        """
        if not self.exists:
            with short_lived():
                if self._initial is not None:
                    changes = merge.upsert(
                        self._initial, materialize(changes), keys, version
                    )
                self.replace(changes.sortWithinPartitions(*keys), progress)
            return
        keys, version = list(keys), list(version)
        if self._commit.upserts and (keys, version) != (
            self._commit.keys,
            self._commit.version,
        ):
            self.compact()
        schema = self._schema_with(changes)
        part = self._write(changes.sortWithinPartitions(*keys))
        upserts = [*self._commit.upserts, part]
        arrivals = self._arrivals(part)
        self._publish(
            progress,
            schema=schema,
            upserts=upserts,
            arrivals=arrivals,
            keys=keys,
            version=version,
        )
        if len(upserts) >= MAX_PENDING_UPSERTS:
            self.compact()

    def compact(self) -> None:
        """Compact the table into a single directory if it spans more than one."""
        if len(self._commit.parts) + len(self._commit.upserts) > 1:
            keys = self._commit.keys
            arrivals = self._arrivals()
            part = self._write(self.read().orderBy(*keys) if keys else self.read())
            arrivals = arrivals if len(arrivals) <= MAX_ARRIVALS else [part]
            self._publish(None, parts=[part], upserts=[], arrivals=arrivals)

    def _arrivals(self, *new_parts: str) -> list[str]:
        commit = self._commit
        return [*(commit.arrivals or commit.parts + commit.upserts), *new_parts]

    def _pending_changes(self) -> DataFrame:
        commit = self._commit
        if len(commit.upserts) == 1:
            return self._scan(commit.upserts)
        upsert_dfs = [
            self._scan([part]).selectExpr("*", f"{index} AS _upsert")
            for index, part in enumerate(commit.upserts)
        ]
        changes = reduce(DataFrame.union, upsert_dfs)
        return get_top_ranked(changes, commit.keys, [*commit.version, "_upsert"]).drop(
            "_upsert"
        )

    def _scan(self, parts: Sequence[str]) -> DataFrame:
        return self.spark.read.load(
            [f"{self.path}/{part}" for part in parts],
            format=self._commit.file_format,
            schema=StructType.fromJson(self._commit.schema),
        )

    def _schema_with(self, df: DataFrame) -> dict:
        """Return the table schema with new columns appended. They read as null in older parts."""
        existing_fields = (
            StructType.fromJson(self._commit.schema).fields if self.exists else []
        )
        columns = {column.name: column for column in existing_fields}
        for column in df.schema:
            existing = columns.setdefault(column.name, column)
            if existing.simpleString() != column.simpleString():
                raise ValueError(
                    f"{self.path} holds {existing.simpleString()}, not {column.simpleString()}."
                )
        return StructType(list(columns.values())).jsonValue()

    def _write(self, df: DataFrame, partition_by: str | None = None) -> str:
        part = f"{self._commit.number + 1:010d}-{uuid.uuid4().hex[:12]}"
        if partition_by:
            # Rebalance to avoid small files and split skewed partitions.
            df = df.hint("rebalance", partition_by)
        df.write.save(
            f"{self.path}/{part}", self._commit.file_format, partitionBy=partition_by
        )
        return part

    def _publish(self, progress: Mapping | None, **updates: object) -> None:
        number = self._commit.number + 1
        progress = {**self._commit.progress, **(progress or {})}
        commit = replace(self._commit, number=number, progress=progress, **updates)
        manifest_file = Location(self.spark, f"{self.path}/_commits/{number:010d}.json")
        manifest_file.publish_json(asdict(commit))
        self._commit = commit
