"""Helpers for querying the batch log, which may contain duplicate rows for an attempt."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, arrays_zip, col, inline, lit, try_divide, when

from millrace.operators.skew import lookup_join

ATTEMPT_KEY = ["run_id", "batch_no", "attempt"]
COMPARED_CACHE_MODES = ["uncached", "cached"]


def get_distinct_attempts(log_df: DataFrame, *cols: str) -> DataFrame:
    """Select the attempt key and the given columns, and drop duplicates."""
    return log_df.select(*ATTEMPT_KEY, *cols).distinct()


def get_successful_attempts(log_df: DataFrame, *cols: str) -> DataFrame:
    """Return the deduplicated attempts that succeeded."""
    return get_distinct_attempts(log_df.filter(~col("failed")), *cols)


def with_run_columns(
    df: DataFrame, runs: DataFrame, *cols: str, one_row_per_run: bool = False
) -> DataFrame:
    """Left join the given columns from ``runs`` on ``run_id``. Unmatched rows get nulls.

    Args:
        one_row_per_run: Skip hot key detection, which is unnecessary with one row per run.
    """
    run_lookup = runs.select(col("run_id").alias("_run"), *cols)
    hot_runs = [] if one_row_per_run else None
    return lookup_join(df, run_lookup, {"run_id": "_run"}, left_hot=hot_runs).drop(
        "_run"
    )


def with_workload_and_cache_mode(
    df: DataFrame, runs: DataFrame, one_row_per_run: bool = False
) -> DataFrame:
    """Add ``workload`` and ``cache_mode``, keeping only rows from cached and uncached runs."""
    df = with_run_columns(
        df, runs, "workload", "cache_mode", one_row_per_run=one_row_per_run
    )
    return df.filter(col("cache_mode").isin(COMPARED_CACHE_MODES))


def pivot_cache_modes(
    df: DataFrame, label_col: str, metrics: dict[str, Column]
) -> DataFrame:
    """Pivot to one row per workload and metric, with ``uncached`` and ``cached`` value columns.

    Args:
        df: One row per ``workload`` and ``cache_mode``. Workloads missing a mode are dropped.
        label_col: The output column that holds the metric name.
    """
    values = array(*(metric.cast("double") for metric in metrics.values()))
    pivoted_df = df.groupBy("workload").agg(
        *(
            F.max(when(col("cache_mode") == mode, values)).alias(mode)
            for mode in COMPARED_CACHE_MODES
        )
    )
    return (
        pivoted_df.dropna(subset=COMPARED_CACHE_MODES)
        .withColumn(label_col, lit(list(metrics)))
        .select("workload", inline(arrays_zip(label_col, *COMPARED_CACHE_MODES)))
    )


def percent_of_uncached(value: Column) -> Column:
    """Return a value as a percentage of the pivoted ``uncached`` column, or null if that is 0."""
    return try_divide(100 * value, col("uncached"))


def finite_or_null(col_name: str) -> Column:
    """Replace NaN and infinite values in the column with null."""
    return when(F.abs(col_name) < float("inf"), col(col_name))
