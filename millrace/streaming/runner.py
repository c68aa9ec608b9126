"""Helpers to start and stop checkpointed streaming queries that write to a sink."""

import logging
from collections.abc import Iterator, Mapping
from contextlib import contextmanager, suppress
from functools import cache
from threading import Lock, Thread

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from millrace.errors import require_settings
from millrace.files import Folder
from millrace.schemas import empty_frame
from millrace.session import (
    DISK_STATE_SETTINGS,
    LOCAL_CHECKPOINT_SETTINGS,
    STREAM_SETTINGS,
    get_unset_defaults,
    scoped_settings,
)
from millrace.sinks.base import BatchId, Sink

log = logging.getLogger(__name__)

AVAILABLE_NOW = "available_now"

_launch_settings_lock = Lock()


def start_stream(
    stream_df: DataFrame, sink: Sink, checkpoint_path: str, **settings: object
) -> StreamingQuery:
    """Start a query that writes each micro-batch to a sink and closes the sink on termination.

    A failed batch is logged and stops the query without being committed. Restarting from the same
    checkpoint replays the same rows with the same ``BatchId``.

    Keyword Args:
        trigger: An interval such as '1 minute'; ``AVAILABLE_NOW`` to process the backlog and
            stop; or None to start each batch as soon as input is available.
        output_mode: Use 'update' to emit the changed groups of a streaming aggregation.
        state_partitions: Number of state store partitions for a new aggregation. Defaults to the
            number of shuffle partitions.
        state_on_disk: Store a new aggregation's state in RocksDB, as needed for per-key state.
        min_task_bytes: Minimum file split size for small batches, instead of the default 4 MB.
    """
    query = _start(stream_df, sink, checkpoint_path, **settings)
    Thread(target=_close_on_termination, args=(query, sink), daemon=True).start()
    return query


def start_append(
    stream_df: DataFrame,
    output_path: str,
    checkpoint_path: str,
    *,
    format: str = "parquet",
    options: Mapping[str, str] | None = None,
    trigger: str | None = None,
) -> StreamingQuery:
    """Start an append query using the format's native streaming sink, with no Python callback.

    Use this when the processing fits in a single query plan, such as a stream-static join. The
    output tracks committed batch ids, so it must always be used with the same checkpoint.
    """
    require_settings(output_path=output_path, checkpoint_path=checkpoint_path)
    writer = stream_df.writeStream.format(format).options(
        **(options or {}), path=output_path
    )
    return _start_query(stream_df.sparkSession, writer, checkpoint_path, trigger, {})


@contextmanager
def running(
    stream_df: DataFrame, sink: Sink, checkpoint_path: str, **settings: object
) -> Iterator[StreamingQuery]:
    """Like ``start_stream``, but stop the query and close the sink when the block exits."""
    query = _start(stream_df, sink, checkpoint_path, **settings)
    try:
        yield query
    finally:
        query.stop()
        sink.close()


@contextmanager
def stopping(query: StreamingQuery) -> Iterator[StreamingQuery]:
    """Stop a running query when the ``with`` block exits."""
    try:
        yield query
    finally:
        query.stop()


def drain(
    stream_df: DataFrame, sink: Sink, checkpoint_path: str, **settings: object
) -> None:
    """Process all input available since the last checkpoint, blocking until done."""
    with running(
        stream_df, sink, checkpoint_path, trigger=AVAILABLE_NOW, **settings
    ) as query:
        query.awaitTermination()


@contextmanager
def logged_errors(action: str) -> Iterator[None]:
    """Log and re-raise any exception raised in the block."""
    try:
        yield
    except Exception as error:
        log.error("Could not %s: %s", action, error)
        raise


def _start(
    stream_df: DataFrame,
    sink: Sink,
    checkpoint_path: str,
    *,
    trigger: str | None = None,
    output_mode: str = "append",
    state_partitions: int | None = None,
    state_on_disk: bool = False,
    min_task_bytes: int | None = None,
) -> StreamingQuery:
    require_settings(checkpoint_path=checkpoint_path)
    spark = stream_df.sparkSession
    sink.prepare(empty_frame(spark, stream_df.schema))

    @cache
    def get_stream_id() -> str:
        return Folder(spark, checkpoint_path).read_json("metadata")["id"]

    def process_batch(batch_df: DataFrame, batch_number: int) -> None:
        with logged_errors(f"process batch {batch_number} of {checkpoint_path}"):
            sink.write(batch_df, BatchId(get_stream_id(), batch_number))

    writer = stream_df.writeStream.foreachBatch(process_batch).outputMode(output_mode)
    settings = (
        {"spark.sql.shuffle.partitions": state_partitions} if state_partitions else {}
    )
    if state_on_disk:
        settings |= get_unset_defaults(spark, DISK_STATE_SETTINGS)
    if min_task_bytes:
        settings |= get_unset_defaults(
            spark, {"spark.sql.files.openCostInBytes": min_task_bytes}
        )
    return _start_query(spark, writer, checkpoint_path, trigger, settings)


def _start_query(
    spark: SparkSession,
    writer: DataStreamWriter,
    checkpoint_path: str,
    trigger: str | None,
    settings: Mapping[str, object],
) -> StreamingQuery:
    if trigger == AVAILABLE_NOW:
        writer = writer.trigger(availableNow=True)
    elif trigger:
        writer = writer.trigger(processingTime=trigger)
    is_local = Folder(spark, checkpoint_path).is_on_local_disk()
    defaults = STREAM_SETTINGS | (LOCAL_CHECKPOINT_SETTINGS if is_local else {})
    with _launch_settings_lock, scoped_settings(
        spark, {**get_unset_defaults(spark, defaults), **settings}
    ):
        query = writer.start(checkpointLocation=checkpoint_path)
    log.info("Started stream %s with the checkpoint %s", query.id, checkpoint_path)
    return query


def _close_on_termination(query: StreamingQuery, sink: Sink) -> None:
    try:
        with suppress(StreamingQueryException):
            query.awaitTermination()
        sink.close()
    except Exception as error:
        log.debug("The session ended before its stream could be closed: %s", error)
