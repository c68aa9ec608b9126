"""Replay historical data as a live feed, for backfills and for testing job settings."""

from collections import deque
from collections.abc import Callable, Sequence
from typing import Literal

from pyspark.sql import Column, DataFrame, DataFrameReader
from pyspark.sql import functions as F
from pyspark.sql.functions import timestamp_seconds, unix_micros, unix_seconds
from pyspark.sql.streaming import DataStreamReader, StreamingQuery

from millrace.execution import cluster_for_write
from millrace.files import Folder
from millrace.functions.time import EXACT_JSON_TIMES
from millrace.operators.json_lines import LINE
from millrace.session import WRITE_SETTINGS, scoped_settings
from millrace.sinks.line_files import write_line_files

_FORMAT_OPTIONS = {
    # Small row groups let Spark split a time slot across all cores, even if it has few files.
    "parquet": {"parquet.block.size": str(4 << 20)},
    "json": EXACT_JSON_TIMES,
    "text": {"lineSep": "\n"},
}


def due_time_by_equal_intervals(
    df: DataFrame, time_col: str, max_intervals: int
) -> Column:
    """Return a ``due`` time that bins ``time_col`` into up to ``max_intervals`` equal intervals."""
    seconds = unix_seconds(time_col)
    start, end = df.agg(F.min(seconds), F.max(seconds)).first()
    start, end = start or 0, end or 0
    interval = (end - start) // max_intervals + 1
    return timestamp_seconds(seconds - (seconds - start) % interval + interval)


def stage_commits(df: DataFrame, time_col: str, path: str) -> int:
    """Write one Parquet file per commit to a new path, with modification times in commit order.

    Returns the number of commits, one for each distinct value of ``time_col``.
    """
    commits_df = df.withColumn("_commit", unix_micros(time_col)).repartition("_commit")
    with scoped_settings(df.sparkSession, WRITE_SETTINGS):
        commits_df.write.option("maxRecordsPerFile", 0).parquet(
            path, partitionBy="_commit"
        )
    folder = Folder(df.sparkSession, path)
    partition_values = (name.partition("_commit=")[2] for name in folder.names())
    commit_times = sorted(int(commit) for commit in partition_values if commit)
    for mtime_seconds, commit in enumerate(commit_times, start=1):
        for file in folder.names(f"_commit={commit}"):
            folder.set_time(f"_commit={commit}/{file}", 1000 * mtime_seconds)
    return len(commit_times)


class Replay:
    """Simulates a live feed by delivering rows to the ``inbox`` directory, one time slot at a time.

    All rows are staged once, without a shuffle. Delivering a slot only renames its directory, so
    a batch can contain any number of files and they become visible to a stream atomically. When
    used as a context manager, it deletes its files on exit.

    Args:
        workspace: Parent directory in which the feed's directory is created.
        due: Delivery time of each row, in whole seconds. Rows with the same time form a slot.
        format: File format. Text files contain only the ``raw_line`` column.
        files_by: Partition columns, with one file per value. Stored in the path, not in the rows.

    Attributes:
        now: Due time of the current slot, in Unix epoch seconds.
    """

    def __init__(
        self,
        df: DataFrame,
        workspace: str,
        due: Column,
        *,
        format: Literal["parquet", "json", "text"] = "parquet",
        files_by: Sequence[str] = (),
    ):
        self.spark = df.sparkSession
        self.format = format
        self.now = 0
        self._workspace = Folder(self.spark, workspace)
        self._name = self._workspace.reserve("feed-")
        self._folder = Folder(self.spark, self._workspace / self._name)
        self.inbox = self._folder / "inbox"

        staged_df = df.withColumn("_due", unix_seconds(due))
        if format == "text":
            staged_df = staged_df.select(LINE, "_due", *files_by)
        self.schema = staged_df.drop("_due", *files_by).schema
        if files_by:
            staged_df = cluster_for_write(staged_df, files_by)
        self._as_line_files = (
            files_by and format == "text" and self._folder.is_on_local_disk()
        )
        if self._as_line_files:
            write_line_files(
                staged_df, self._folder.local_path("waiting"), LINE, "_due", files_by
            )
        else:
            writer = staged_df.write.format(format).options(**_FORMAT_OPTIONS[format])
            with scoped_settings(self.spark, WRITE_SETTINGS):
                writer.partitionBy("_due", *files_by).save(self._folder / "waiting")
        self._folder.create("inbox")
        slots = (name.partition("_due=")[2] for name in self._folder.names("waiting"))
        self._slots = sorted(int(slot) for slot in slots if slot)
        self.pending = deque(self._slots)

    def __enter__(self) -> "Replay":
        return self

    def __exit__(self, *exc_info: object) -> None:
        # Line files are stored under <inbox or waiting>/<slot>/<part>.
        self._workspace.discard(
            self._name, crowded_depth=3 if self._as_line_files else 0
        )

    def clock(self) -> int:
        """Return the simulated time. Replaces ``time.time`` in jobs that run on replayed data."""
        return self.now

    def read(self) -> DataFrame:
        """Read the rows delivered so far."""
        return self._load(self.spark.read)

    def stream(self) -> DataFrame:
        """Stream the rows delivered so far, followed by all later deliveries."""
        return self._load(self.spark.readStream)

    def deliver_next(self) -> None:
        """Deliver the earliest pending slot, if any."""
        if self.pending:
            self.now = self.pending.popleft()
            self._folder.rename(f"waiting/_due={self.now}", f"inbox/{self.now}")

    def deliver(self, until: float = float("inf")) -> None:
        """Deliver every slot that is due at or before ``until``."""
        while self.pending and self.pending[0] <= until:
            self.deliver_next()

    def rewind(self) -> None:
        """Reset all delivered slots to pending, so the feed can be replayed for another job."""
        for slot in set(self._slots) - set(self.pending):
            self._folder.rename(f"inbox/{slot}", f"waiting/_due={slot}")
        self.pending, self.now = deque(self._slots), 0

    def play(
        self, query: StreamingQuery, before: Callable[[int], None] | None = None
    ) -> None:
        """Deliver the pending slots to a running query, one micro-batch per slot.

        Args:
            before: Called with each slot's due time before delivery, while the query is idle.
        """
        query.processAllAvailable()
        while self.pending:
            if before:
                before(self.pending[0])
            self.deliver_next()
            query.processAllAvailable()

    def _load(self, reader: DataFrameReader | DataStreamReader) -> DataFrame:
        reader = reader.options(
            recursiveFileLookup=True, **_FORMAT_OPTIONS[self.format]
        )
        return reader.load(self.inbox, self.format, self.schema)
