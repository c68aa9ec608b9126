"""Exact percentiles computed without collecting a group's values in a single task."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, coalesce, col, count, floor, lit, when

from millrace.execution import materialize_if_large
from millrace.functions.columns import column, columns
from millrace.operators.ordered import with_running_aggregates


def summarize_distribution(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    quantile: float,
    sum_cols: Sequence[str] = (),
) -> DataFrame:
    """Compute ``count``, ``sum``, ``min``, ``max`` and one ``percentile`` per group.

    ``value_col`` must be non-null. The percentile is linearly interpolated at position
    quantile * (count - 1). Spark's built-in exact percentile holds all of a group's distinct values
    in memory; this implementation uses cumulative counts over a histogram instead.

    Args:
        sum_cols: Additional columns to sum per group.
    """
    value, frequency = column(value_col), col("_n")
    totals = [F.sum(column(name)).alias(name) for name in sum_cols]
    histogram_df = df.groupBy(*columns(keys), value).agg(
        count("*").alias("_n"), *totals
    )
    ranked_df = with_running_aggregates(
        materialize_if_large(histogram_df, "histogram"),
        keys,
        [value],
        {"_before": (F.sum, frequency)},
        totals={"count": frequency},
    )
    position = quantile * (col("count") - 1)
    cumulative_count = coalesce("_before", lit(0)) + frequency
    lower = F.min(when(cumulative_count > floor(position), value)).cast("double")
    upper = F.min(when(cumulative_count > ceil(position), value)).cast("double")
    return ranked_df.groupBy(*columns(keys), "count").agg(
        F.sum(value.cast("double") * frequency).alias("sum"),
        F.min(value).alias("min"),
        F.max(value).alias("max"),
        (lower + (position - floor(position)) * (upper - lower)).alias("percentile"),
        *totals,
    )
