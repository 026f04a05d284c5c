"""Offline ticket service backed by a table of published ticket versions.

A ticket's current version at a given time is the highest ``version_id`` published up to that time.
The ticket and its body are returned if that version's ``changed_at`` is in the requested slice.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketmill.functions.missing import is_valid_id
from ticketmill.operators.joins import look_up_keys
from ticketmill.operators.latest import get_latest_per_key
from ticketmill.operators.temporal import range_join
from ticketmill.scratch import materialize
from ticketmill.sources.change_source import PollWindows
from ticketmill.sources.service import Poll


class OfflineTicketService:
    """Substitute for ``TicketService`` when there is no server or only a data export."""

    def __init__(self, versions: DataFrame):
        self._versions = versions.filter(is_valid_id("ticket_id"))

    def stream_polls(
        self, spark: SparkSession, options: Mapping[str, object]
    ) -> DataFrame:
        """Return a stream with one micro-batch per poll. See ``change_source`` for the options."""
        spark.dataSource.register(PollWindows)
        return spark.readStream.format(PollWindows.name()).options(**options).load()

    def answer_poll(self, poll: Poll, batch_df: DataFrame) -> DataFrame:
        """Return ``(ticket_id, version_id, body)`` for each ticket listed by the poll.

        The time filter is pushed down to the scan, so bodies outside the window are not loaded.
        """
        since, until, at = (
            f"TIMESTAMP_NTZ '{t}'" for t in (poll.since, poll.until, poll.at)
        )
        published = self._versions.filter(f"published_at <= {at}")
        current = published.groupBy("ticket_id").agg(
            F.max("version_id").alias("version_id")
        )
        in_window = published.filter(f"changed_at >= {since} AND changed_at <= {until}")
        candidates = in_window.select("ticket_id", "version_id", "body")
        latest = get_latest_per_key(candidates, ["ticket_id"], ["version_id"])
        return latest.join(current, ["ticket_id", "version_id"], "left_semi")

    def answer_slices(self, slices: DataFrame) -> DataFrame:
        """Return ``(ticket_id, version_id, slice_start, body)`` for current versions in each slice.

        Slices must be disjoint and span ``slice_start`` to ``slice_end``, inclusive. Only the
        bodies of the listed versions are shuffled.
        """
        change_times = self._versions.select("ticket_id", "version_id", "changed_at")
        current = get_latest_per_key(change_times, ["ticket_id"], ["version_id"])
        listed = materialize(
            range_join(current, "changed_at", slices, "slice_start", "slice_end")
        )
        bodies = look_up_keys(
            self._versions.select("version_id", "body"), listed, "version_id"
        )
        responses = listed.join(bodies.dropDuplicates(["version_id"]), "version_id")
        return responses.select("ticket_id", "version_id", "slice_start", "body")
