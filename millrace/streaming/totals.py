"""Streaming aggregates that are maintained incrementally in tables."""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    isnull,
    lit,
    when,
)

from millrace.execution import persisted
from millrace.functions.columns import column, columns
from millrace.functions.time import HOUR, MINUTE, period_start, seconds_between
from millrace.sinks.append_table import AppendTable
from millrace.sinks.base import BatchId, FanOut, Sink, Transformed
from millrace.sinks.keyed_table import KeyedTable
from millrace.streaming.cache import DimensionCache
from millrace.streaming.enrichment import Enricher

SEGMENT_WINDOW_KEYS = ["window_start", "segment"]


class IncrementalAggregator(Sink):
    """Aggregates each batch by the table's keys and merges the result into the stored rows.

    The table commits the batch id atomically with its rows, so replays are not double-counted.

    Args:
        merge_funcs: Maps each non-key column to the aggregate function that merges its values.
    """

    def __init__(
        self, table: KeyedTable, merge_funcs: Mapping[str, Callable[[Column], Column]]
    ):
        self.table = table
        self.merges = merge_funcs

    def prepare(self, df: DataFrame) -> None:
        self.table.prepare(self._merge(df))

    def write(self, df: DataFrame, batch_id: BatchId) -> int:
        if self.table.has(batch_id):
            return 0
        partial_df = self._merge(df)
        if self.table.is_blank():
            return self.table.write(partial_df, batch_id)
        with persisted(partial_df):
            merged_df = self._merge(
                partial_df.unionByName(self.table.lookup(partial_df))
            )
            return self.table.write(merged_df, batch_id)

    def _merge(self, df: DataFrame) -> DataFrame:
        return df.groupBy(columns(self.table.keys)).agg(
            *(
                merge_func(column(name)).alias(name)
                for name, merge_func in self.merges.items()
            )
        )


def compute_running_totals(records_df: DataFrame) -> DataFrame:
    """Compute the record count, value sum and event-time range for each id.

    Run in update mode with state on disk; each batch then emits only the totals it changed.
    """
    return (
        records_df.filter("id IS NOT NULL")
        .groupBy("id")
        .agg(
            count("*").alias("records"),
            F.sum("value").alias("value_sum"),
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
        )
    )


def create_match_count_sink(
    known_ids: DimensionCache, counts_table: AppendTable
) -> Sink:
    """Create a sink that counts records by dimension match outcome; see ``match_rate_report``.

    Records are pre-aggregated by id, so a hot key contributes only a few rows to the join.

    Args:
        known_ids: The distinct ids in the dimension.
        counts_table: Table that per-batch counts are appended to, so no batch reads earlier counts.
    """

    def count_per_id(records_df: DataFrame) -> DataFrame:
        hour_start = period_start("arrived_at", HOUR).alias("hour_start")
        return records_df.groupBy(hour_start, "producer", "id").agg(
            count("*").alias("records")
        )

    def count_per_outcome(joined_df: DataFrame) -> DataFrame:
        is_unmatched = isnull("dim_id")
        outcome = when(isnull("id"), "null_id").when(is_unmatched, "unmatched")
        return joined_df.groupBy(
            "hour_start",
            "producer",
            outcome.otherwise("matched").alias("outcome"),
            when(is_unmatched, col("id")).alias("unmatched_id"),
        ).agg(F.sum("records").alias("records"))

    return Transformed(
        count_per_id, Enricher(known_ids, Transformed(count_per_outcome, counts_table))
    )


def match_rate_report(counts_df: DataFrame) -> DataFrame:
    """Roll up ``create_match_count_sink`` output into match rates per hour and producer."""

    def count_records(outcome: str) -> Column:
        return F.sum(when(col("outcome") == outcome, col("records")).otherwise(0))

    return (
        counts_df.groupBy("hour_start", "producer")
        .agg(
            F.sum("records").alias("records"),
            count_records("matched").alias("matched"),
            count_records("null_id").alias("null_ids"),
            count_records("unmatched").alias("unmatched"),
            count_distinct("unmatched_id").alias("unmatched_ids"),
        )
        .withColumn("match_rate", col("matched") / col("records"))
    )


def segment_weights(dimension: DataFrame) -> DataFrame:
    """Count the dimension ``rows`` per id and segment, for ``create_segment_window_sink``."""
    return dimension.groupBy("id", "segment").agg(count("*").alias("rows"))


def create_segment_window_sink(
    segments: DimensionCache,
    totals_table: KeyedTable,
    rejects: Sink,
    window_seconds: int = 10 * MINUTE,
    tolerance_seconds: int = HOUR,
) -> Sink:
    """Create a sink that aggregates the enriched stream by event-time window and segment.

    Each record's event time is checked against its own arrival time rather than a watermark, so
    totals do not depend on batch boundaries and a producer with a fast clock cannot close windows
    early.

    Args:
        segments: Cache of ``segment_weights``. Weighting by row count avoids join fan-out.
        totals_table: A table keyed by ``SEGMENT_WINDOW_KEYS``.
        rejects: Sink for records whose ``ts`` is null or differs from their arrival time by more
            than the tolerance.
    """
    is_on_time = (
        F.abs(seconds_between("ts", "arrived_at")) <= tolerance_seconds
    ).eqNullSafe(True)

    def aggregate_per_id(records_df: DataFrame) -> DataFrame:
        window_start = period_start("ts", window_seconds).alias("window_start")
        return (
            records_df.filter(is_on_time)
            .groupBy(window_start, "id")
            .agg(
                count("*").alias("records"),
                F.sum("value").alias("value_sum"),
                F.max("value").alias("value_max"),
            )
        )

    def apply_weights(joined_df: DataFrame) -> DataFrame:
        weight = coalesce("dim_rows", lit(1))
        return joined_df.select(
            "window_start",
            col("dim_segment").alias("segment"),
            (col("records") * weight).alias("joined_rows"),
            (col("value_sum") * weight).alias("value_sum"),
            "value_max",
        )

    merge_funcs = {"joined_rows": F.sum, "value_sum": F.sum, "value_max": F.max}
    totals_sink = Transformed(
        apply_weights, IncrementalAggregator(totals_table, merge_funcs)
    )
    return FanOut(
        Transformed(lambda df: df.filter(~is_on_time), rejects),
        Transformed(aggregate_per_id, Enricher(segments, totals_sink, prefix_all=True)),
    )
