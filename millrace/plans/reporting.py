"""Reporting plans over ``batch_log`` and ``job_runs``, which also accept ``RunRecorder`` output."""

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession

from millrace.plans.dataset import (
    CUTOVER,
    PlanRun,
    is_before_cutover,
    table,
    load_tables,
)
from millrace.reports import (
    cache_use,
    lifetimes,
    models,
    performance,
    reliability,
    scaling,
)
from millrace.reports.log import ATTEMPT_KEY, get_distinct_attempts, with_run_columns
from millrace.reports.performance import Prices


def _load_log_and_runs(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return load_tables(spark, data_dir, "batch_log", "job_runs")


def latency_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the average, minimum, maximum and 95th percentile batch duration per run."""
    return performance.compute_latency_per_run(*_load_log_and_runs(spark, data_dir))


def approx_latency_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate batch duration percentiles per cache mode, by hour and overall."""
    return performance.compute_latency_trend(*_load_log_and_runs(spark, data_dir))


def throughput_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute batch counts, record counts and records processed per second, by run and hour."""
    return performance.compute_hourly_throughput(table(spark, data_dir, "batch_log"))


def trigger_overruns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how often and by how much each run's batches exceed the trigger interval."""
    return performance.compute_trigger_overruns(*_load_log_and_runs(spark, data_dir))


def run_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return a report comparing cached and uncached performance per workload."""
    report = performance.compare_speed(*_load_log_and_runs(spark, data_dir))
    return PlanRun(spark, data_dir, "run-comparison").store(report, "report")


def resource_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare CPU, memory, dimension loads and data read per workload, with and without caching."""
    return performance.compare_resources(*_load_log_and_runs(spark, data_dir))


def cost_comparison(
    spark: SparkSession, data_dir: str, prices: Prices = Prices()
) -> DataFrame:
    """Compute each workload's hourly cost with and without caching, and the savings."""
    return performance.compare_costs(*_load_log_and_runs(spark, data_dir), prices)


def cache_hit_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the cache hit rate and number of dimension loads per run."""
    return cache_use.compute_hit_rates(*_load_log_and_runs(spark, data_dir))


def cache_refresh_pattern(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each cache load with its cause, hits served and whether the table had changed."""
    return cache_use.build_load_history(*_load_log_and_runs(spark, data_dir))


def cache_lifetime_tradeoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate five cache TTLs and count the resulting loads and stale batches per run."""
    return lifetimes.simulate_cache_ttls(table(spark, data_dir, "batch_log"))


def memory_pressure_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find periods of sustained memory pressure in which a run should have evicted its cache."""
    return reliability.find_memory_pressure_periods(table(spark, data_dir, "batch_log"))


def failure_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each failed batch with its first error, failure count and recovery time."""
    return reliability.find_failed_batches(table(spark, data_dir, "batch_log"))


def scaling_threshold_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the batch size where each workload stops scaling linearly, for cache hits and misses."""
    return scaling.fit_scaling_thresholds(*_load_log_and_runs(spark, data_dir))


def batch_duration_model(
    spark: SparkSession, data_dir: str, cutover: datetime = CUTOVER
) -> DataFrame:
    """Train on batches before the cutover and predict the duration of later batches."""
    log, runs = _load_log_and_runs(spark, data_dir)
    completed = log.filter("NOT failed AND duration_ms IS NOT NULL")
    return _backtest(
        completed, runs, cutover, "duration_ms", models.fit_duration, "predicted_ms"
    )


def batch_failure_model(
    spark: SparkSession, data_dir: str, cutover: datetime = CUTOVER
) -> DataFrame:
    """Train on attempts before the cutover and predict the failure risk of later attempts."""
    log, runs = _load_log_and_runs(spark, data_dir)
    return _backtest(log, runs, cutover, "failed", models.fit_failure_risk, "risk")


def _backtest(
    log: DataFrame,
    runs: DataFrame,
    cutover: datetime,
    label: str,
    fit: Callable[[DataFrame], Column],
    prediction_col: str,
) -> DataFrame:
    def build_examples(df: DataFrame) -> DataFrame:
        enriched = with_run_columns(df, runs, *models.RUN_FEATURES)
        return get_distinct_attempts(
            enriched, label, *models.BATCH_FEATURES, *models.RUN_FEATURES
        )

    is_train = is_before_cutover("started_at", cutover)
    prediction = fit(build_examples(log.filter(is_train)).drop(*ATTEMPT_KEY))
    return build_examples(log.filter(~is_train)).select(
        *ATTEMPT_KEY, label, prediction.alias(prediction_col)
    )
