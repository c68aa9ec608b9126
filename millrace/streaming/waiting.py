"""Handle late-arriving dimensions by buffering unmatched records until their key is inserted."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit, struct, unix_micros, when

from millrace.execution import persisted, should_cache
from millrace.functions.columns import column, columns
from millrace.functions.time import HALF_HOUR, MICROS, plus_seconds
from millrace.operators.enrich import PREFIX
from millrace.operators.keyed import first_per_key
from millrace.operators.skew import lookup_join
from millrace.operators.versions import ChangeLog
from millrace.sinks.base import BatchId, Sink
from millrace.sinks.keyed_table import KeyedTable
from millrace.streaming.cache import DimensionCache


def union_records_and_changes(
    records_df: DataFrame, changes_df: DataFrame
) -> DataFrame:
    """Union both streams for ``UnmatchedRecordBuffer``. Each row has a ``record`` or ``change``."""
    return records_df.select(struct("*").alias("record")).unionByName(
        changes_df.select(struct("*").alias("change")), allowMissingColumns=True
    )


class UnmatchedRecordBuffer(Sink):
    """Buffers each unmatched record until its dimension key is inserted or the wait times out.

    A record is ``resolved`` by the first non-delete change for its key, if that change is committed
    by the record's deadline. It expires once the change stream has advanced past the deadline, so
    the result does not depend on how the streams interleave. Buffered records and inserts are kept
    in tables under ``state_path``, so a hot key cannot overload a single state store.

    Args:
        known_keys: The distinct keys in the initial dimension. Matching records are not emitted.
        attributes: Columns to add from the resolving change, prefixed with ``dim_``.
        max_change_delay: Maximum lag of changes behind records, in seconds. If set, incoming
            records also advance the watermark, so records expire even if the change stream is idle.
    """

    def __init__(
        self,
        spark: SparkSession,
        known_keys: DimensionCache,
        attributes: Sequence[str],
        state_path: str,
        output: Sink,
        *,
        wait_seconds: int = HALF_HOUR,
        max_change_delay: int | None = None,
        arrival_column: str = "arrived_at",
        change_log: ChangeLog = ChangeLog(),
    ):
        self.known = known_keys
        self.attributes = list(attributes)
        self.output = output
        self.max_change_delay = max_change_delay
        self.arrival = arrival_column
        self.log = change_log
        self.deadline = plus_seconds(column(arrival_column), wait_seconds)
        self.creations = KeyedTable(
            spark, f"{state_path}/creations", change_log.key, buckets=1
        )
        self.waiting = KeyedTable(
            spark, f"{state_path}/waiting", change_log.key, buckets=1
        )

    def prepare(self, df: DataFrame) -> None:
        self.creations.prepare(self._first_creations(df))
        self.waiting.prepare(df.select("record.*"))
        self.output.prepare(self._judge(df.select("record.*")))

    def write(self, df: DataFrame, batch_id: BatchId) -> int:
        if self.waiting.has(batch_id):
            return 0
        with persisted(df, only_if=should_cache(df)):
            inserts_df = self._first_creations(df)
            self.creations.write(
                inserts_df.join(
                    self.creations.lookup(inserts_df), self.log.key, "left_anti"
                ),
                batch_id,
            )
            watermark = self._horizon(df)
            pending_df = self.waiting.read().unionByName(self._unknown_records(df))
            is_expired = (unix_micros(self.deadline) < lit(watermark)).eqNullSafe(True)
            should_emit = col("resolved") | is_expired
            with persisted(pending_df), persisted(
                self._judge(pending_df)
            ) as enriched_df:
                rows_written = self.output.write(
                    enriched_df.filter(should_emit), batch_id
                )
                remaining_df = enriched_df.filter(~should_emit).select(
                    columns(pending_df.columns)
                )
                self.waiting.overwrite(
                    remaining_df, batch_id, notes={"horizon": watermark}
                )
        self.waiting.vacuum()
        return rows_written

    def close(self) -> None:
        self.known.release()
        self.output.close()

    def release_all(self) -> int:
        """Flush all buffered records. Call only after both streams have permanently ended."""
        batch_id = BatchId("end-of-input", 0)
        if self.waiting.has(batch_id):
            return 0
        pending_df = self.waiting.read()
        rows_written = self.output.write(self._judge(pending_df), batch_id)
        self.waiting.overwrite(pending_df.limit(0), batch_id, self.waiting.notes)
        return rows_written

    def _first_creations(self, df: DataFrame) -> DataFrame:
        upserts_df = (
            df.filter("change IS NOT NULL")
            .select("change.*")
            .filter(~self.log.is_delete)
        )
        projected_df = upserts_df.select(
            columns([self.log.key, *self.log.order, *self.attributes])
        )
        return first_per_key(projected_df, self.log.key, self.log.order)

    def _unknown_records(self, df: DataFrame) -> DataFrame:
        key = self.log.key
        records_df = df.select("record.*").filter(column(key).isNotNull())
        joined_df = self.known.snapshot().enrich(
            records_df, {key: key}, prefix="_known_"
        )
        return joined_df.filter(column(f"_known_{key}").isNull()).select(
            columns(records_df.columns)
        )

    def _horizon(self, df: DataFrame) -> int | None:
        """Return the watermark, in epoch microseconds, before which all changes have been seen."""
        max_change_time, max_arrival_time = df.agg(
            F.max(unix_micros(col("change")[self.log.time])),
            F.max(unix_micros(col("record")[self.arrival])),
        ).first()
        candidates = [self.waiting.notes.get("horizon"), max_change_time]
        if max_arrival_time is not None and self.max_change_delay is not None:
            candidates.append(max_arrival_time - self.max_change_delay * MICROS)
        return max((ts for ts in candidates if ts is not None), default=None)

    def _judge(self, records_df: DataFrame) -> DataFrame:
        """Build the output row for each record, assuming no further changes arrive."""
        key = self.log.key
        inserts_df = self.creations.lookup(records_df).select(
            column(key).alias("_created"), struct("*").alias("_change")
        )
        change = col("_change")
        is_resolved = (change[self.log.time] <= self.deadline).eqNullSafe(True)

        def get_resolved_value(name: str) -> Column:
            return when(is_resolved, change[name])

        released_at = when(
            is_resolved, greatest(column(self.arrival), change[self.log.time])
        )
        return lookup_join(records_df, inserts_df, {key: "_created"}).select(
            *columns(records_df.columns),
            is_resolved.alias("resolved"),
            get_resolved_value(self.log.position).alias(self.log.position),
            *(
                get_resolved_value(name).alias(PREFIX + name)
                for name in self.attributes
            ),
            released_at.otherwise(self.deadline).alias("released_at"),
        )
