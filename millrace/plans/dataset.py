"""Telemetry input tables for the plans. See the README for their schemas."""

import math
from contextlib import AbstractContextManager
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, timestamp_seconds

from millrace.execution import get_parallelism, estimate_size_bytes
from millrace.functions.columns import ColumnNames
from millrace.operators.replica import stamp
from millrace.session import scoped_settings
from millrace.sinks.append_table import AppendTable
from millrace.sinks.base import Sink
from millrace.sinks.bulk import create_table
from millrace.sinks.keyed_table import KeyedTable
from millrace.sources.dimension import StoredDimension
from millrace.sources.json_files import JsonFields
from millrace.sources.replay import Replay, due_time_by_equal_intervals
from millrace.sources.tables import MAX_BATCH_BYTES, read_table, stream_table
from millrace.streaming.runner import running
from millrace.workspace import new_workspace

# Timestamp in the recorded data at which plans restart a job, take a snapshot or test a model.
CUTOVER = datetime(2025, 3, 4, tzinfo=UTC)

COMMIT_ORDER = ["committed_at", "row_id"]
DOCUMENT_CONTENT = ["value", "ts", "status", "amount", "tags", "address", "memo"]

RECORD_FIELDS = JsonFields(
    declared="record_id bigint, id string, value int, ts timestamp, kind string",
    strict=("record_id", "value", "ts"),
    hints="channel string, score double",
)


def is_before_cutover(time_col: str, cutover: datetime) -> Column:
    """Return true for rows whose ``time_col`` is strictly before the cutover."""
    return col(time_col) < lit(cutover)


def due_time_by_cutover(time_col: str, cutover: datetime) -> Column:
    """Return a ``Replay`` due time: the cutover for earlier rows, one second later otherwise."""
    return timestamp_seconds(
        int(cutover.timestamp())
        + (~is_before_cutover(time_col, cutover)).cast("bigint")
    )


class PlanRun:
    """Context for one plan run: its input tables and a new workspace for its output."""

    def __init__(self, spark: SparkSession, data_dir: str, label: str):
        self.spark = spark
        self.data_dir = data_dir
        self.workspace = new_workspace(spark, label)
        self.checkpoint = self.path("checkpoint")

    def table(self, name: str) -> DataFrame:
        """Read an input table as a batch DataFrame."""
        return table(self.spark, self.data_dir, name)

    def stream(self, name: str) -> DataFrame:
        """Stream an input table in place, for jobs that do not depend on arrival order."""
        return stream_table(self.spark, table_path(self.data_dir, name))

    def dimension(self, name: str) -> StoredDimension:
        """Return an input table as a static dimension."""
        path = table_path(self.data_dir, name)
        return StoredDimension.table(self.spark, path, immutable_files=True)

    def changing_dimension(self, name: str, changes: Replay) -> StoredDimension:
        """Return an input table as a dimension that includes the changes delivered so far."""
        path = table_path(self.data_dir, name)
        return StoredDimension.with_change_log(
            self.spark, path, changes.inbox, changes.schema
        )

    def replay(self, df: DataFrame, due_time: Column, **settings: object) -> Replay:
        """Stage rows in the workspace for delivery at ``due_time``."""
        return Replay(df, self.workspace, due_time, **settings)

    def replay_in_order(
        self, df: DataFrame, time_col: str, batches: int = 2, **settings: object
    ) -> Replay:
        """Replay rows by ``time_col`` in ``batches`` equal intervals, or more for large inputs."""
        num_intervals = max(
            batches, math.ceil(estimate_size_bytes(df) / MAX_BATCH_BYTES)
        )
        return self.replay(
            df, due_time_by_equal_intervals(df, time_col, num_intervals), **settings
        )

    def play(self, replay: Replay, sink: Sink, stamped: bool = False) -> None:
        """Start a query from the run's checkpoint, replay the remaining data, and stop it."""
        stream_df = stamp(replay.stream()) if stamped else replay.stream()
        with running(stream_df, sink, self.checkpoint) as query:
            replay.play(query)

    def play_stateful(self, stream_df: DataFrame, sink: Sink, *replays: Replay) -> None:
        """Like ``play``, for a stream with keyed state. Each replay delivers one slot per round."""
        state_options = {
            "state_on_disk": True,
            "state_partitions": get_parallelism(self.spark),
        }
        with running(
            stream_df, sink, self.checkpoint, output_mode="update", **state_options
        ) as query:
            query.processAllAvailable()
            while any(replay.pending for replay in replays):
                for replay in replays:
                    replay.deliver_next()
                query.processAllAvailable()

    def listing_many_files(self) -> AbstractContextManager[None]:
        """Inside a ``with`` block, list files in one task per core instead of one per file."""
        config_key = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
        return scoped_settings(self.spark, {config_key: get_parallelism(self.spark)})

    def path(self, name: str) -> str:
        """Return the path of ``name`` in the workspace."""
        return f"{self.workspace}/{name}"

    def store(self, df: DataFrame, name: str) -> DataFrame:
        """Write a new table and read it back."""
        create_table(df, self.path(name))
        return read_table(self.spark, self.path(name))

    def append_table(self, name: str, **settings: object) -> AppendTable:
        """Open an append-only table in the workspace."""
        return AppendTable(self.spark, self.path(name), **settings)

    def keyed_table(
        self, name: str, keys: ColumnNames = "id", **settings: object
    ) -> KeyedTable:
        """Open a keyed table in the workspace."""
        return KeyedTable(self.spark, self.path(name), keys, **settings)

    def starting_collection(self) -> KeyedTable:
        """Create the keyed table ``collection`` from the documents in ``replica_docs``."""
        collection = self.keyed_table("collection")
        collection.overwrite(self.table("replica_docs"))
        return collection


def table_path(data_dir: str, name: str) -> str:
    """Return a table's path, which is either a Parquet file or a directory of Parquet files."""
    return f"{data_dir}/{name}.parquet"


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one table from ``data_dir``."""
    return read_table(spark, table_path(data_dir, name))


def load_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read the named tables from ``data_dir``."""
    return [table(spark, data_dir, name) for name in names]
