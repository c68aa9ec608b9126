"""Plans that run each dimension caching strategy against the same replayed stream.

Each non-empty half-hour window is one batch, and the job's clock is set to the end of that window.
Before each batch, the entity changes committed by then are applied to the stored dimension.
"""

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from millrace.functions.time import HALF_HOUR, HOUR, period_ceiling, period_end
from millrace.maintenance import REPAIRED, repair_stale
from millrace.plans.dataset import CUTOVER, PlanRun, load_tables
from millrace.reports.lifetimes import audit_staleness
from millrace.reports.log import with_run_columns
from millrace.sinks.base import Sink
from millrace.sinks.keyed_table import InsertOnlySink
from millrace.sources.replay import Replay
from millrace.streaming.cache import (
    Adaptive,
    DimensionCache,
    Expiring,
    OnChange,
    Pinned,
    RefreshPolicy,
)
from millrace.streaming.enrichment import Enricher
from millrace.streaming.metrics import MemoryLog, RunRecorder
from millrace.streaming.runner import running

_ENTITY_COLUMNS = ["id", "value", "segment"]
_ENRICHED_COLUMNS = [
    "record_id",
    "id",
    "value",
    "dim_id",
    "dim_value",
    "dim_segment",
    "batch_clock",
]


def enrich_pinned_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich every batch from the snapshot loaded by the first batch."""
    return _enrich_with_changing_dimension(spark, data_dir, Pinned()).select(
        *_ENRICHED_COLUMNS, "loaded_at"
    )


def enrich_fresh_each_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich without caching, so each batch reads the current dimension."""
    return _enrich_with_changing_dimension(spark, data_dir, None).select(
        _ENRICHED_COLUMNS
    )


def enrich_ttl_refresh(
    spark: SparkSession, data_dir: str, ttl_seconds: int = HOUR
) -> DataFrame:
    """Reload the cached dimension once it is older than ``ttl_seconds``."""
    return _enrich_with_changing_dimension(
        spark, data_dir, Expiring(ttl_seconds)
    ).select(*_ENRICHED_COLUMNS, "loaded_at")


def enrich_refresh_on_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reload the cached dimension only when its files have changed."""
    return _enrich_with_changing_dimension(spark, data_dir, OnChange()).select(
        *_ENRICHED_COLUMNS, "loaded_at"
    )


def enrich_adaptive_lifetime(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cache the dimension with a TTL that halves when the data has changed and doubles otherwise.

    Each row includes the load time of the snapshot it used and the TTL in effect.
    """
    policy = Adaptive(HOUR, shortest=HALF_HOUR / 2)
    enriched_df = _enrich_with_changing_dimension(spark, data_dir, policy)
    return enriched_df.select(*_ENRICHED_COLUMNS, "loaded_at", "lifetime_seconds")


def enrich_cache_fallback(
    spark: SparkSession, data_dir: str, cutover: datetime = CUTOVER
) -> DataFrame:
    """Cache the dimension with a one-hour TTL until the budget drops to zero after ``cutover``."""

    def get_budget_bytes(now: float) -> int | None:
        return None if now <= cutover.timestamp() else 0

    enriched_df = _enrich_with_changing_dimension(
        spark, data_dir, Expiring(), get_budget_bytes
    )
    return enriched_df.select(*_ENRICHED_COLUMNS, "loaded_at")


def cache_memory_guard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return memory metrics for two runs that evict the cache above 80% and 0% memory usage."""
    run = PlanRun(spark, data_dir, "memory-guard")
    entities = run.dimension("entities").select(*_ENTITY_COLUMNS)
    metrics_table = run.append_table("readings")
    with _replay_records_half_hourly(run) as replay:
        for threshold_pct in (80, 0):
            cache = DimensionCache(
                entities, Expiring(), max_memory_pct=threshold_pct, clock=replay.clock
            )
            job = MemoryLog(
                Enricher(cache, run.append_table(f"enriched-{threshold_pct}")),
                cache,
                metrics_table,
            )
            with running(
                replay.stream(), job, run.path(f"checkpoint-{threshold_pct}")
            ) as query:
                replay.play(query)
            replay.rewind()
    return metrics_table.read().withColumn(
        "threshold_pct", col("threshold_pct").cast("int")
    )


def enrich_repair_stale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich with a one-hour cache TTL, then repair the rows enriched from stale entities."""
    run = PlanRun(spark, data_dir, "repair-stale")
    enriched_table = run.keyed_table(
        "enriched", ["id", "batch_clock"], buckets=1, repeated_keys=True
    )
    _replay_with_changing_dimension(run, InsertOnlySink(enriched_table), Expiring())
    repair_stale(
        enriched_table,
        run.table("entities").select(_ENTITY_COLUMNS),
        run.table("entity_changes"),
    )
    return (
        enriched_table.read()
        .select(*_ENRICHED_COLUMNS, "loaded_at", REPAIRED)
        .fillna(False, [REPAIRED])
    )


def cache_staleness_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the records per batch that a cache with a one-hour TTL would enrich from stale rows."""
    return audit_staleness(
        *load_tables(spark, data_dir, "stream_records", "entity_changes")
    )


def batch_metrics_record(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich the same batches with and without a cache, and return the per-batch metrics."""
    run = PlanRun(spark, data_dir, "batch-metrics")
    entities = run.dimension("entities").select(*_ENTITY_COLUMNS)
    with _replay_records_half_hourly(run) as replay:
        for mode, policy in {"cached": Expiring(), "uncached": None}.items():
            recorder = RunRecorder(spark, run.path("metrics"), "telemetry", mode)
            cache = DimensionCache(entities, policy, clock=replay.clock)
            job = Enricher(
                cache, run.append_table(f"enriched-{mode}"), recorder=recorder
            )
            with running(replay.stream(), job, run.path(f"checkpoint-{mode}")) as query:
                replay.play(query)
            replay.rewind()
    return with_run_columns(
        recorder.batches.read(), recorder.runs.read(), "cache_mode"
    ).select(
        "cache_mode",
        "batch_no",
        "batch_clock",
        "input_rows",
        "output_rows",
        "cache_hit",
        "duration_ms",
    )


def _replay_records_half_hourly(run: PlanRun) -> Replay:
    records_df = run.table("stream_records").select(
        "record_id", "id", "value", "arrived_at"
    )
    return run.replay(records_df, period_end("arrived_at", HALF_HOUR))


def _enrich_with_changing_dimension(
    spark: SparkSession,
    data_dir: str,
    policy: RefreshPolicy | None,
    get_budget_bytes: Callable[[float], int | None] = lambda now: None,
) -> DataFrame:
    run = PlanRun(spark, data_dir, "enrich-amid-changes")
    output = run.append_table("enriched")
    _replay_with_changing_dimension(run, output, policy, get_budget_bytes)
    return output.read()


def _replay_with_changing_dimension(
    run: PlanRun,
    output: Sink,
    policy: RefreshPolicy | None,
    get_budget_bytes: Callable[[float], int | None] = lambda now: None,
) -> None:
    visible_at = period_ceiling("committed_at", HALF_HOUR)
    with (
        _replay_records_half_hourly(run) as record_replay,
        run.replay(run.table("entity_changes"), visible_at) as change_replay,
    ):
        cache = DimensionCache(
            run.changing_dimension("entities", change_replay).select(*_ENTITY_COLUMNS),
            policy,
            budget_bytes=lambda: get_budget_bytes(record_replay.clock()),
            clock=record_replay.clock,
        )
        job = Enricher(cache, output, prefix_all=True, provenance=True)
        with running(
            record_replay.stream().drop("arrived_at"), job, run.checkpoint
        ) as query:
            record_replay.play(query, before=change_replay.deliver)
