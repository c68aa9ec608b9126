"""Latency, throughput, resource usage and cost reports, including the impact of caching."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    greatest,
    isnotnull,
    lit,
    percentile_approx,
    try_divide,
    unix_micros,
    when,
)

from millrace.functions.time import HOUR, MICROS, period_start
from millrace.operators.percentiles import summarize_distribution
from millrace.reports.log import (
    get_distinct_attempts,
    finite_or_null,
    percent_of_uncached,
    pivot_cache_modes,
    get_successful_attempts,
    with_run_columns,
    with_workload_and_cache_mode,
)

GIGABYTE = 1e9


@dataclass(frozen=True)
class Prices:
    """Prices in dollars per dimension load, per gigabyte read and per cluster hour by cache mode."""

    per_load: float = 0.02
    per_gigabyte: float = 0.02
    per_uncached_hour: float = 20.0
    per_cached_hour: float = 15.0


def compute_latency_per_run(log_df: DataFrame, runs: DataFrame) -> DataFrame:
    """Compute the mean, min, max and exact p95 duration of each run's successful batches."""
    durations = get_successful_attempts(
        log_df.dropna(subset=["duration_ms"]), "duration_ms"
    )
    stats_df = summarize_distribution(durations, ["run_id"], "duration_ms", 0.95)
    return with_run_columns(
        stats_df, runs, "cache_mode", one_row_per_run=True
    ).selectExpr(
        "run_id",
        "cache_mode",
        "count AS batches",
        "sum / count AS avg_ms",
        "min AS min_ms",
        "max AS max_ms",
        "percentile AS p95_ms",
    )


def compute_latency_trend(
    log_df: DataFrame, runs: DataFrame, accuracy: int = 1000
) -> DataFrame:
    """Compute latency percentiles per cache mode and hour. A null ``hour_start`` means all hours.

    Args:
        accuracy: Limits a percentile's rank error to the batch count divided by this value.
    """
    durations = with_run_columns(
        log_df.dropna(subset=["duration_ms"]), runs, "cache_mode"
    )
    durations = durations.dropna(subset=["cache_mode"]).withColumn(
        "hour_start", period_start("started_at", HOUR)
    )
    percentiles = percentile_approx("duration_ms", [0.5, 0.95, 0.99], accuracy)
    return (
        get_successful_attempts(durations, "cache_mode", "hour_start", "duration_ms")
        .groupingSets(
            [["cache_mode", "hour_start"], ["cache_mode"]], "cache_mode", "hour_start"
        )
        .agg(count("*").alias("batches"), percentiles.alias("p"))
        .selectExpr(
            "* EXCEPT (p)", "p[0] AS p50_ms", "p[1] AS p95_ms", "p[2] AS p99_ms"
        )
    )


def compute_hourly_throughput(log_df: DataFrame) -> DataFrame:
    """Compute successful batches, records and records per processing second by run and hour."""
    has_metrics = isnotnull("input_rows") & isnotnull("duration_ms")
    measured_rows = F.sum(when(has_metrics, col("input_rows").cast("double")))
    measured_ms = F.sum(when(has_metrics, col("duration_ms").cast("double")))
    return (
        get_successful_attempts(log_df, "started_at", "input_rows", "duration_ms")
        .groupBy("run_id", period_start("started_at", HOUR).alias("hour_start"))
        .agg(
            count("*").alias("batches"),
            coalesce(F.sum("input_rows"), lit(0)).alias("records"),
            try_divide(1000 * measured_rows, measured_ms).alias("records_per_second"),
        )
    )


def compute_trigger_overruns(log_df: DataFrame, runs: DataFrame) -> DataFrame:
    """Report how often and by how much batches overran, for each run with a trigger interval.

    Batch duration is summed over all attempts. ``utilisation`` is the mean batch duration divided
    by the interval; a value above 1 means the run is building a backlog.
    """
    attempts = with_run_columns(
        log_df.dropna(subset=["duration_ms"]), runs, "trigger_seconds"
    )
    batches = (
        get_distinct_attempts(
            attempts.filter("trigger_seconds > 0"), "trigger_seconds", "duration_ms"
        )
        .groupBy("run_id", "trigger_seconds", "batch_no")
        .agg(F.sum("duration_ms").alias("busy_ms"))
    )
    interval_ms = 1000 * col("trigger_seconds").cast("bigint")
    overrun_ms = greatest(col("busy_ms") - interval_ms, lit(0))
    return batches.groupBy("run_id", "trigger_seconds").agg(
        count("*").alias("batches"),
        count_if(overrun_ms > 0).alias("overruns"),
        F.max(overrun_ms).alias("worst_overrun_ms"),
        (avg("busy_ms") / interval_ms).alias("utilisation"),
    )


def compare_speed(log_df: DataFrame, runs: DataFrame) -> DataFrame:
    """Compare uncached and cached latency and throughput per workload, with percent improvement."""
    attempts = with_workload_and_cache_mode(
        log_df.dropna(subset=["duration_ms", "input_rows"]), runs
    )
    batches = get_successful_attempts(
        attempts, "workload", "cache_mode", "duration_ms", "input_rows"
    )
    stats_df = summarize_distribution(
        batches, ["workload", "cache_mode"], "duration_ms", 0.95, ["input_rows"]
    )
    metrics = {
        "avg_ms": col("sum") / col("count"),
        "min_ms": col("min"),
        "max_ms": col("max"),
        "p95_ms": col("percentile"),
        "records_per_second": try_divide(1000.0 * col("input_rows"), col("sum")),
    }
    uncached = col("uncached")
    cached = col("cached")
    higher_is_better = col("metric") == "records_per_second"
    improvement = when(higher_is_better, cached - uncached).otherwise(uncached - cached)
    return pivot_cache_modes(stats_df, "metric", metrics).withColumn(
        "improvement_pct", percent_of_uncached(improvement)
    )


def compare_resources(log_df: DataFrame, runs: DataFrame) -> DataFrame:
    """Compare uncached and cached resource usage per workload.

    ``difference`` is in percentage points for CPU and memory, and in percent for other metrics.
    """
    gauges = {
        name: try_divide(f"{name}_sum", f"{name}_readings")
        for name in ("cpu_pct", "memory_pct")
    }
    rates = {
        "loads_per_hour": _per_hour("loads"),
        "gb_per_hour": _per_hour("gigabytes"),
    }
    delta = col("cached") - col("uncached")
    is_gauge = col("metric").isin(*gauges)
    difference = when(is_gauge, delta).otherwise(percent_of_uncached(delta))
    return pivot_cache_modes(
        _aggregate_usage(log_df, runs), "metric", gauges | rates
    ).withColumn("difference", difference)


def compare_costs(
    log_df: DataFrame, runs: DataFrame, prices: Prices = Prices()
) -> DataFrame:
    """Compare uncached and cached hourly cost in dollars per workload, with percent savings."""
    is_cached = col("cache_mode") == "cached"
    costs = {
        "storage": prices.per_load * _per_hour("loads"),
        "network": prices.per_gigabyte * _per_hour("gigabytes"),
        "compute": when(is_cached, prices.per_cached_hour).otherwise(
            prices.per_uncached_hour
        ),
    }
    usage_df = _aggregate_usage(log_df, runs).filter(col("hours") > 0)
    return pivot_cache_modes(
        usage_df, "factor", costs | {"total": sum(costs.values())}
    ).withColumn("savings_pct", percent_of_uncached(col("uncached") - col("cached")))


def _per_hour(col_name: str) -> Column:
    return try_divide(col_name, "hours")


def _aggregate_usage(log_df: DataFrame, runs: DataFrame) -> DataFrame:
    """Sum usage per workload and cache mode. A run spans its first to its last ``started_at``."""
    aggs = {
        "micros": F.max(unix_micros("started_at")) - F.min(unix_micros("started_at")),
        "loads": count_if(~col("cache_hit")),
        "bytes": F.sum(coalesce("bytes_read", lit(0)).cast("double")),
    }
    for name in ("cpu_pct", "memory_pct"):
        aggs |= {
            f"{name}_sum": F.sum(finite_or_null(name)),
            f"{name}_readings": count(finite_or_null(name)),
        }
    run_usage = (
        get_distinct_attempts(
            log_df, "started_at", "cache_hit", "bytes_read", "cpu_pct", "memory_pct"
        )
        .groupBy("run_id")
        .agg(*(expr.alias(name) for name, expr in aggs.items()))
    )
    return (
        with_workload_and_cache_mode(run_usage, runs, one_row_per_run=True)
        .groupBy("workload", "cache_mode")
        .agg(*(F.sum(name).alias(name) for name in aggs))
        .withColumns(
            {
                "hours": col("micros") / (HOUR * MICROS),
                "gigabytes": col("bytes") / GIGABYTE,
            }
        )
    )
