"""Run and batch metrics for ``millrace.reports`` and job monitoring."""

import itertools
import json
import secrets
import time
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import asdict, dataclass
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    count,
    from_json,
    inline,
    lit,
    timestamp_micros,
    unix_micros,
)

from millrace.session import storage_memory
from millrace.sinks.append_table import AppendTable
from millrace.sinks.base import BatchId, Sink
from millrace.streaming.cache import DimensionCache

RUN_COLUMNS = (
    "run_id bigint, workload string, cache_mode string, workers int, trigger_seconds int, "
    "table_bytes bigint, launched_at timestamp"
)
ATTEMPT_COLUMNS = (
    "run_id bigint, batch_no bigint, attempt bigint, started_at timestamp, batch_clock timestamp, "
    "input_rows bigint, output_rows bigint, duration_ms bigint, cache_hit boolean, "
    "table_version bigint, bytes_read bigint, cpu_pct double, memory_pct double, failed boolean, "
    "error_text string"
)
MEMORY_COLUMNS = (
    "threshold_pct double, batch_clock timestamp, output_rows bigint, memory_pct double, "
    "held_bytes bigint, cache_mode string"
)
PROGRESS_COLUMNS = (
    "batch_no bigint, input_rows bigint, written_ids bigint, reached_at timestamp, "
    "pending_rows bigint, duration_ms bigint"
)


@dataclass
class AttemptMetrics:
    """Metrics reported by a step for one batch attempt. Unset fields are logged as null."""

    batch_clock: float | None = None
    input_rows: int | None = None
    output_rows: int | None = None
    cache_hit: bool | None = None
    table_version: int | None = None
    bytes_read: int | None = None
    cpu_pct: float | None = None
    memory_pct: float | None = None


class RunRecorder:
    """Appends to ``job_runs`` and ``batch_log`` under ``path``, which multiple runs may share.

    Each attempt is written as soon as it ends, so even long runs retain their full history.

    Args:
        workload: A label that groups runs for comparison.
        cache_mode: 'cached' or 'uncached'.
        run_id: Pass the same ID after a restart to resume the run.
        watch_dimension: Whether to list the dimension's files on every batch. Their fingerprint is
            logged as ``table_version`` and, on a cache miss, their size as ``bytes_read``.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        workload: str,
        cache_mode: str,
        *,
        run_id: int | None = None,
        workers: int | None = None,
        trigger_seconds: int | None = None,
        table_bytes: int | None = None,
        watch_dimension: bool = False,
    ):
        self.spark = spark
        self.watch_dimension = watch_dimension
        self.run_id = secrets.randbits(63) if run_id is None else run_id
        self.runs = AppendTable(spark, f"{path}/job_runs.parquet")
        self.batches = AppendTable(spark, f"{path}/batch_log.parquet")
        run_df = self._row(
            RUN_COLUMNS,
            workload=workload,
            cache_mode=cache_mode,
            workers=workers,
            trigger_seconds=trigger_seconds,
            table_bytes=table_bytes,
            launched_at=_format_timestamp(time.time()),
        )
        self.runs.write(run_df, BatchId(f"run-{self.run_id}", 0))
        self.batches.prepare(self._row(ATTEMPT_COLUMNS))

    @contextmanager
    def attempt(self, batch: BatchId) -> Iterator[AttemptMetrics]:
        """Time the block and log it as the batch's next attempt, whether or not it fails."""
        metrics = AttemptMetrics(memory_pct=storage_memory(self.spark).used_pct)
        error_text = None
        started_at = time.time()
        timer_start = time.perf_counter()
        try:
            yield metrics
        except Exception as error:
            error_text = f"{type(error).__name__}: {error}"
            raise
        finally:
            duration_ms = int(1000 * (time.perf_counter() - timer_start))
            attempt_no, entry_id = self._next_entry(batch)
            batch_ts = (
                None
                if metrics.batch_clock is None
                else _format_timestamp(metrics.batch_clock)
            )
            attempt_df = self._row(
                ATTEMPT_COLUMNS,
                **asdict(metrics) | {"batch_clock": batch_ts},
                batch_no=batch.number,
                attempt=attempt_no,
                started_at=_format_timestamp(started_at),
                duration_ms=duration_ms,
                failed=error_text is not None,
                error_text=error_text,
            )
            self.batches.write(attempt_df, entry_id)

    def _next_entry(self, batch: BatchId) -> tuple[int, BatchId]:
        for attempt_no in itertools.count(1):
            entry_id = BatchId(f"run-{self.run_id}-attempt-{attempt_no}", batch.number)
            if not self.batches.has(entry_id):
                return attempt_no, entry_id

    def _row(self, schema: str, **values: object) -> DataFrame:
        return _create_single_row_df(self.spark, schema, run_id=self.run_id, **values)


class MetricsLoggingSink(Sink):
    """Logs batch metrics for any sink. ``Enricher`` logs its own, including cache usage."""

    def __init__(self, output: Sink, recorder: RunRecorder):
        self.output = output
        self.recorder = recorder

    def prepare(self, df: DataFrame) -> None:
        self.output.prepare(df)

    def write(self, df: DataFrame, batch: BatchId) -> int:
        with self.recorder.attempt(batch) as metrics:
            metrics.input_rows = df.count()
            metrics.output_rows = self.output.write(df, batch)
        return metrics.output_rows

    def close(self) -> None:
        self.output.close()


class MemoryLog(Sink):
    """Appends one row per batch with a dimension cache's memory reading and cache mode.

    Args:
        output: The sink that uses ``dimension``. The dimension must have ``max_memory_pct`` set.
    """

    def __init__(self, output: Sink, dimension: DimensionCache, readings: AppendTable):
        self.output = output
        self.dimension = dimension
        self.readings = readings

    def prepare(self, df: DataFrame) -> None:
        self.output.prepare(df)
        self.readings.prepare(_create_single_row_df(df.sparkSession, MEMORY_COLUMNS))

    def write(self, df: DataFrame, batch: BatchId) -> int:
        rows_written = self.output.write(df, batch)
        reading = self.dimension.reading
        reading_df = _create_single_row_df(
            df.sparkSession,
            MEMORY_COLUMNS,
            threshold_pct=self.dimension.max_memory_pct,
            batch_clock=_format_timestamp(reading.now),
            output_rows=rows_written,
            memory_pct=reading.memory_pct,
            held_bytes=reading.held_bytes,
            cache_mode="cached" if self.dimension.is_holding else "uncached",
        )
        self.readings.write(reading_df, batch)
        return rows_written

    def close(self) -> None:
        self.output.close()


class ProgressLog(Sink):
    """Appends one row per replication batch with its high-water mark and remaining backlog.

    Replays leave the existing row unchanged, and empty batches are not logged.

    Args:
        source: Reads the current state of the source table.
        commit_time: The commit timestamp column, in both the batches and the source.
    """

    def __init__(
        self,
        output: Sink,
        source: Callable[[], DataFrame],
        commit_time: Column,
        progress: AppendTable,
    ):
        self.output = output
        self.source = source
        self.time = commit_time
        self.progress = progress

    def prepare(self, df: DataFrame) -> None:
        self.output.prepare(df)
        self.progress.prepare(_create_single_row_df(df.sparkSession, PROGRESS_COLUMNS))
        self._extent(df)

    def write(self, df: DataFrame, batch: BatchId) -> int:
        timer_start = time.perf_counter()
        rows_written = self.output.write(df, batch)
        duration_ms = int(1000 * (time.perf_counter() - timer_start))
        input_rows, max_commit_micros = self._extent(df).first()
        if input_rows:
            high_water_mark = timestamp_micros(lit(max_commit_micros).cast("bigint"))
            progress_df = _create_single_row_df(
                df.sparkSession,
                PROGRESS_COLUMNS,
                batch_no=batch.number,
                input_rows=input_rows,
                written_ids=rows_written,
                pending_rows=self.source().filter(self.time > high_water_mark).count(),
                duration_ms=duration_ms,
            )
            self.progress.write(
                progress_df.withColumn("reached_at", high_water_mark), batch
            )
        return rows_written

    def close(self) -> None:
        self.output.close()

    def _extent(self, df: DataFrame) -> DataFrame:
        return df.agg(count("*"), F.max(unix_micros(self.time)))


def _create_single_row_df(
    spark: SparkSession, schema: str, **values: object
) -> DataFrame:
    """Create a single-row DataFrame from a literal, so writing it starts no Python worker."""
    row = from_json(lit(json.dumps(values)), schema)
    return spark.range(1, numPartitions=1).select(inline(array(row)))


def _format_timestamp(epoch_seconds: float) -> str:
    return datetime.fromtimestamp(epoch_seconds, UTC).isoformat()
