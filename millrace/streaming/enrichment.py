"""Stream enrichment by joining each micro-batch to a dimension."""

from contextlib import ExitStack

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, timestamp_seconds

from millrace.execution import is_tiny, persisted, should_cache
from millrace.functions.columns import ColumnNames, as_name_list
from millrace.operators.enrich import PREFIX
from millrace.operators.skew import hot_keys
from millrace.sinks.base import BatchId, Sink
from millrace.streaming.cache import DimensionCache, Snapshot
from millrace.streaming.metrics import AttemptMetrics, RunRecorder


class Enricher(Sink):
    """Left-joins each batch to a dimension and forwards the result. Chain one per dimension.

    Args:
        on: The stream-side join key columns, if their names differ from the dimension's.
        prefix: See ``enrich``, which also documents ``prefix_all``.
        provenance: Whether to add ``batch_no``, ``batch_clock``, and the ``loaded_at`` and
            ``lifetime_seconds`` of the dimension snapshot used for the batch.
        recorder: Records the row counts, duration and cache usage of each batch attempt.
        cache_batches: Whether to cache a batch that is scanned twice. Unnecessary if an upstream
            step already caches it.
    """

    def __init__(
        self,
        dimension: DimensionCache,
        output: Sink,
        *,
        on: ColumnNames | None = None,
        prefix: str = PREFIX,
        prefix_all: bool = False,
        provenance: bool = False,
        recorder: RunRecorder | None = None,
        cache_batches: bool = True,
    ):
        self.dimension = dimension
        self.output = output
        self.on = dict(
            zip(as_name_list(on or dimension.keys), dimension.keys, strict=True)
        )
        self.prefix = prefix
        self.prefix_all = prefix_all
        self.provenance = provenance
        self.recorder = recorder
        self.cache_batches = cache_batches

    def prepare(self, df: DataFrame) -> None:
        empty_snapshot = Snapshot(self.dimension.source.load().limit(0), 0, 0)
        self.output.prepare(self._join(df, empty_snapshot, 0))

    def has(self, batch: BatchId) -> bool:
        # Never skip a batch when recording, as the successful attempt still has to be logged.
        return not self.recorder and self.output.has(batch)

    def write(self, df: DataFrame, batch: BatchId) -> int:
        if not self.recorder:
            return self._enrich(df, batch, AttemptMetrics())
        with self.recorder.attempt(batch) as metrics:
            metrics.input_rows = df.count()
            listing = (
                self.dimension.source.listing()
                if self.recorder.watch_dimension
                else None
            )
            metrics.output_rows = self._enrich(df, batch, metrics)
            if listing:
                metrics.table_version = listing.digest
                metrics.bytes_read = 0 if metrics.cache_hit else listing.size_bytes
        return metrics.output_rows

    def close(self) -> None:
        self.dimension.release()
        self.output.close()

    def _enrich(self, df: DataFrame, batch: BatchId, metrics: AttemptMetrics) -> int:
        with ExitStack() as cache_stack:
            # When both sides of the join are large, hot key detection rescans the batch.
            if self.cache_batches:
                cache_stack.enter_context(persisted(df, only_if=should_cache(df)))
            snapshot = self.dimension.snapshot(
                lambda: hot_keys(df, list(self.on), is_tiny)
            )
            metrics.batch_clock, metrics.cache_hit = snapshot.now, snapshot.hit
            if not snapshot.samples_records():
                cache_stack.close()
            return self.output.write(self._join(df, snapshot, batch.number), batch)

    def _join(self, df: DataFrame, snapshot: Snapshot, batch_no: int) -> DataFrame:
        joined_df = snapshot.enrich(
            df, self.on, prefix=self.prefix, prefix_all=self.prefix_all
        )
        if not self.provenance:
            return joined_df
        policy = self.dimension.policy
        return joined_df.select(
            "*",
            lit(batch_no).cast("bigint").alias("batch_no"),
            timestamp_seconds(lit(snapshot.now)).alias("batch_clock"),
            timestamp_seconds(lit(snapshot.loaded_at)).alias("loaded_at"),
            lit(policy and policy.lifetime_seconds)
            .cast("double")
            .alias("lifetime_seconds"),
        )
