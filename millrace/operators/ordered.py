"""Skew-tolerant ordered window aggregations.

A standard window sorts each group in a single task. Here, hot groups are range-partitioned by
their sort order. Each range is prefixed with a seed row that aggregates the other ranges, so a
window over that range gives the same results as a window over the whole group.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, desc, lit, spark_partition_id

from millrace.execution import repartition_by_even_ranges, get_shuffle_partitions
from millrace.functions.columns import columns
from millrace.operators.skew import has_key_in, hot_keys
from millrace.workspace import materialize

RunningAggregate = tuple[Callable[[str], Column], Column]


def with_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    aggregates: Mapping[str, RunningAggregate],
    *,
    totals: Mapping[str, Column] | None = None,
    hot: Sequence[int] | None = None,
) -> DataFrame:
    """Add running aggregates over the preceding rows in each group, excluding the current row.

    Args:
        aggregates: Maps each output column to a function (``F.sum``, ``F.min`` or ``F.max``) and
            its input. The max of a struct starting with the sort columns gives the previous row.
        totals: Maps each output column to a value to sum over the whole group.
        hot: Precomputed ``hot_keys`` for ``df``, if the caller can find them more cheaply.
    """
    totals = totals or {}
    group_cols = columns(keys)
    hot = hot_keys(df, keys) if hot is None else hot
    df = df.withColumns(
        {name: value for name, (_, value) in aggregates.items()} | dict(totals)
    )
    if not hot:
        return df.withColumns(
            _build_window_columns(aggregates, totals, group_cols, order_by)
        )

    is_hot = has_key_in(keys, hot)
    bucketed_df = _assign_range_buckets(df.filter(is_hot), [*group_cols, *order_by])
    range_aggregates_df = bucketed_df.groupBy(*group_cols, "_range").agg(
        *(agg_func(name).alias(name) for name, (agg_func, _) in aggregates.items()),
        *(F.sum(name).alias(name) for name in totals),
    )
    seed_cols = _build_window_columns(aggregates, totals, group_cols, ["_range"])
    seed_cols |= {name: seed_cols[name] - coalesce(name, lit(0)) for name in totals}
    seed_df = range_aggregates_df.withColumns(seed_cols | {"_leader": lit(True)})
    return (
        df.filter(~is_hot)
        .unionByName(bucketed_df, allowMissingColumns=True)
        .unionByName(seed_df, allowMissingColumns=True)
        .withColumns(
            _build_window_columns(
                aggregates,
                totals,
                [*group_cols, "_range"],
                [desc("_leader"), *order_by],
            )
        )
        .filter(col("_leader").isNull())
        .drop("_range", "_leader")
    )


def _build_window_columns(
    aggregates: Mapping[str, RunningAggregate],
    totals: Mapping[str, Column],
    partition_by: Sequence[Column | str],
    order_by: Sequence[Column | str],
) -> dict[str, Column]:
    window = Window.partitionBy(*partition_by).orderBy(*order_by)
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    running_cols = {
        name: agg_func(name).over(preceding_window)
        for name, (agg_func, _) in aggregates.items()
    }
    return running_cols | {name: F.sum(name).over(full_window) for name in totals}


def _assign_range_buckets(df: DataFrame, order_by: Sequence[Column | str]) -> DataFrame:
    """Assign evenly sized range buckets, materializing the result because the bounds are sampled."""
    partitioned_df = repartition_by_even_ranges(
        df, order_by, get_shuffle_partitions(df.sparkSession)
    )
    return materialize(
        partitioned_df.withColumn("_range", spark_partition_id()), "ranges"
    )
