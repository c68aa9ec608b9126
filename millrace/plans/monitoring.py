"""Monitoring plans for the record stream: totals, lateness, inactivity gaps and key statistics."""

import math
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from millrace.execution import get_parallelism
from millrace.operators.join_profile import estimate_key_overlap
from millrace.plans.dataset import PlanRun, load_tables
from millrace.streaming import monitors, totals
from millrace.streaming.cache import DimensionCache, Expiring
from millrace.streaming.drills import CrashAfterWrite, surviving_planned_crash
from millrace.streaming.runner import drain

# Tasks aggregate before the shuffle, so a monitor needs far fewer state stores than cores.
_CORES_PER_STATE_STORE = 4


def enrich_match_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fraction of stream records that match an entity, per hour and producer."""
    run = PlanRun(spark, data_dir, "match-rate")
    entity_id_cache = DimensionCache(
        run.dimension("entities").distinct_keys("id"), Expiring()
    )
    counts = run.append_table("counts")
    records = run.stream("stream_records").select("arrived_at", "producer", "id")
    drain(
        records, totals.create_match_count_sink(entity_id_cache, counts), run.checkpoint
    )
    return totals.match_rate_report(counts.read())


def stream_segment_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate by segment and 10-minute event-time window, quarantining invalid event times."""
    run = PlanRun(spark, data_dir, "segment-windows")
    segments = run.dimension("entities").transform(totals.segment_weights)
    windows = run.keyed_table("windows", totals.SEGMENT_WINDOW_KEYS, buckets=1)
    quarantine = run.append_table("untimely")
    sink = totals.create_segment_window_sink(
        DimensionCache(segments, Expiring()), windows, quarantine
    )
    records = run.table("stream_records").select(
        "record_id", "id", "value", "ts", "arrived_at"
    )
    with run.replay_in_order(records, "arrived_at") as replay:
        run.play(replay, sink)
    return windows.read()


def stream_running_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute running totals per id, replaying one batch after an injected post-write failure."""
    run = PlanRun(spark, data_dir, "running-totals")
    records = run.table("stream_records").select("id", "value", "ts", "arrived_at")
    with run.replay_in_order(records, "arrived_at", batches=3) as replay:
        updated_totals = totals.compute_running_totals(replay.stream())
        failing_sink = CrashAfterWrite(
            run.keyed_table("totals"), batch_no=len(replay.pending) // 2
        )
        with surviving_planned_crash():
            run.play_stateful(updated_totals, failing_sink, replay)
        run.play_stateful(updated_totals, run.keyed_table("totals"), replay)
    return run.keyed_table("totals").read()


def stream_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report arrival delays per producer, showing what a lateness threshold would drop."""
    counts = _run_streaming_aggregation(
        spark, data_dir, monitors.delay_counts, ["producer", "band"]
    )
    return monitors.lateness_report(counts)


def stream_producer_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps of more than 15 minutes in which a producer delivered no records."""
    periods = _run_streaming_aggregation(
        spark, data_dir, monitors.activity_periods, ["producer", "period"]
    )
    return monitors.inactivity_report(periods)


def approx_distinct_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate hourly and cumulative distinct id counts for sizing the dimension cache."""
    sketches = _run_streaming_aggregation(
        spark, data_dir, monitors.hourly_key_sketches, ["hour_start"]
    )
    return monitors.working_set_report(sketches)


def approx_hot_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ids with roughly 0.4% or more of the stream, using sketches to avoid per-id counters."""
    sketches = _run_streaming_aggregation(
        spark, data_dir, monitors.frequent_key_sketches, ["shard"]
    )
    return monitors.hot_key_report(sketches)


def approx_key_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how many of each producer's ids exist in the dimension, without a join."""
    return estimate_key_overlap(
        *load_tables(spark, data_dir, "stream_records", "entities")
    )


def _run_streaming_aggregation(
    spark: SparkSession,
    data_dir: str,
    aggregate: Callable[[DataFrame], DataFrame],
    keys: Sequence[str],
) -> DataFrame:
    """Run a streaming aggregation over the records, upserting its changed groups into a table."""
    run = PlanRun(spark, data_dir, "monitor")
    state = run.keyed_table("state", keys, buckets=1)
    aggregated = aggregate(run.stream("stream_records"))
    num_partitions = math.ceil(get_parallelism(spark) / _CORES_PER_STATE_STORE)
    drain(
        aggregated,
        state,
        run.checkpoint,
        output_mode="update",
        state_partitions=num_partitions,
    )
    return state.read()
