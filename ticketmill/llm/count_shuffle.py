"""Shuffle n-gram records to numbered partitions, bundling many records into each row.

A task writing directly to thousands of partitions would send only a few records to each, too few to
compress well or amortize the per-row overhead. Instead, each task splits its records across a
bounded number of partition ranges. Ranges that span multiple partitions are split by another shuffle.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.sql import DataFrame

from ticketmill.llm.ragged import run_starts
from ticketmill.llm.sparse_counts import Records
from ticketmill.llm.tasks import Columns, stream_groups

BUNDLE_SCHEMA = "part long, kind int, content binary"
# Salt that distributes the rows for one target partition. A retried task may bundle its records
# differently, so all rows from a task must get the same salt.
SOURCE_PARTITION_EXPR = "spark_partition_id()"

_RECORDS_PER_SPLIT = 500_000


@dataclass(frozen=True)
class ShuffleRouter:
    """Routes records to partitions 0 to ``parts - 1``, at most ``fan_out`` ways per stage."""

    parts: int
    fan_out: int

    def send(
        self, kind: int, records: Records, partition_ids: np.ndarray | int
    ) -> Columns:
        """Bundle records for the first shuffle. Pass a DataFrame of these rows to ``deliver``."""
        partition_ids = np.broadcast_to(partition_ids, len(records)).astype(np.int64)
        return self._split(kind, records, partition_ids, self._range_sizes()[0])

    def deliver(self, bundles_df: DataFrame) -> DataFrame:
        """Shuffle and split bundles until each row's ``part`` is its final target partition."""
        range_sizes = self._range_sizes()
        for range_size, next_range_size in zip(range_sizes, range_sizes[1:]):
            # Salt each range into at most as many groups as it has partitions.
            salted_df = bundles_df.selectExpr(
                "*", f"{SOURCE_PARTITION_EXPR} % {range_size} AS share"
            )
            split_fn = partial(self._split_again, next_range_size)
            bundles_df = stream_groups(
                salted_df, ["kind", "part", "share"], split_fn, BUNDLE_SCHEMA
            )
        return bundles_df

    def _range_sizes(self) -> list[int]:
        sizes = [1]
        while sizes[0] * self.fan_out < self.parts:
            sizes.insert(0, sizes[0] * self.fan_out)
        return sizes

    def _split(
        self, kind: int, records: Records, partition_ids: np.ndarray, range_size: int
    ) -> Columns:
        if range_size > 1:
            records = Records(
                records.words, records.folds, np.vstack([records.values, partition_ids])
            )
        range_ids = partition_ids // range_size
        order = np.argsort((range_ids % self.fan_out).astype(np.uint16), kind="stable")
        groups = np.split(order, run_starts(range_ids[order]))[1:]
        return serialize_bundles(
            kind,
            {range_ids[group[0]]: records.take(group).to_bytes() for group in groups},
        )

    def _split_again(
        self, range_size: int, key: tuple, rows: Iterator[dict]
    ) -> Iterator[Columns]:
        for batch in Records.gather(deserialize_bundles(rows), _RECORDS_PER_SPLIT):
            records = Records(batch.words, batch.folds, batch.values[:-1])
            yield self._split(key[0], records, batch.values[-1], range_size)


def serialize_bundles(kind: int, content_by_partition: dict[int, bytes]) -> Columns:
    """Build one ``BUNDLE_SCHEMA`` row per partition."""
    partition_ids = [int(partition_id) for partition_id in content_by_partition]
    return {
        "part": partition_ids,
        "kind": [kind] * len(partition_ids),
        "content": list(content_by_partition.values()),
    }


def deserialize_bundles(rows: Iterable[dict]) -> Iterator[Records]:
    """Deserialize the records in each ``BUNDLE_SCHEMA`` row."""
    return (Records.from_bytes(row["content"]) for row in rows)
