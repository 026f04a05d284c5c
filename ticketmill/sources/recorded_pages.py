"""A transport that answers listing requests from recorded traffic. It is shipped with the tasks."""

import re
import sys
from collections import defaultdict
from dataclasses import dataclass, field
from urllib.parse import quote

import pyarrow.parquet as pq
from pyarrow.fs import FileSystem, FileType
from pyspark import cloudpickle

from ticketmill.sources.endpoint import RawResponse, Endpoint

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# A task holds the answers for this many consecutive offsets of one scan at a time.
BLOCK_OFFSETS = 20_000


@dataclass(frozen=True)
class RecordedPages(Endpoint):
    """Gives each attempt at a page the next recorded answer, and then none.

    ``url`` is a Parquet folder that Arrow can open, with ``folders`` subfolders ``part=<n>``.
    """

    folders: int = 1
    _block: dict = field(default_factory=dict, repr=False, compare=False)

    @staticmethod
    def part_of_row(folders: int) -> str:
        """The SQL for the subfolder in which a recorded answer must lie."""
        return f"pmod(scan_id % {folders} + page_skip DIV {BLOCK_OFFSETS}, {folders})"

    def send(self, request: dict, attempt: int) -> RawResponse:
        """The status and body that this attempt got."""
        block = request["scan_id"], request["page_skip"] // BLOCK_OFFSETS
        if block not in self._block:
            self._block.clear()
            self._block[block] = self._load(*block)
        answers = self._block[block][request["page_skip"]]
        return answers[attempt] if attempt < len(answers) else (None, None)

    def _load(self, scan_id: int, block: int) -> dict[int, list[RawResponse]]:
        # Hadoop and Arrow know one object store by different names.
        files, root = FileSystem.from_uri(
            quote(re.sub("^s3a:", "s3:", self.url), safe=":/@")
        )
        folder = f"{root}/part={(scan_id + block) % self.folders}"
        answers = defaultdict(list)
        if files.get_file_info(root).type == FileType.NotFound:
            raise FileNotFoundError(
                f"This executor does not see the recording in {self.url}."
            )
        if files.get_file_info(folder).type == FileType.NotFound:
            return answers
        wanted = [
            ("scan_id", "=", scan_id),
            ("page_skip", ">=", block * BLOCK_OFFSETS),
            ("page_skip", "<", (block + 1) * BLOCK_OFFSETS),
        ]
        recorded = pq.read_table(folder, filters=wanted, filesystem=files)
        for row in recorded.sort_by("page_id").to_pylist():
            answers[row["page_skip"]].append((row["http_status"], row["body"]))
        return answers
