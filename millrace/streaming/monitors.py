"""Stream monitors for lateness, inactivity, key cardinality and hot keys.

Each monitor has two stages. The first is an aggregation whose state stays small regardless of
record volume; it needs no watermark, so late records are never dropped. The second builds the
report from that state.
"""

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lead,
    lit,
    when,
)

from millrace.functions.columns import column
from millrace.functions.keys import bucket_of
from millrace.functions.time import HOUR, MINUTE, period_start, seconds_between
from millrace.operators.join_profile import sketch_input

# Maximum delay, in seconds, for each lateness band.
LATENESS_BANDS = {"minute": MINUTE, "ten_minutes": 10 * MINUTE, "hour": HOUR}
INACTIVITY_SECONDS = 15 * MINUTE

# 2^14 registers give a relative standard error of 0.8% and take 16 KB.
HLL_LOG_REGISTERS = 14

# With this many counters, the frequent-items sketch's error is at most 0.04% of its input rows.
HOT_KEY_COUNTERS = 10_000
HOT_KEY_SHARE = 0.004
HOT_KEY_SHARDS = 8


def delay_counts(
    records: DataFrame,
    by: str = "producer",
    sent_col: str = "ts",
    arrival_col: str = "arrived_at",
) -> DataFrame:
    """Compute the record count and maximum delay per producer and lateness ``band``."""
    delay = seconds_between(column(sent_col), column(arrival_col))
    band = when(delay.isNull(), "unknown").when(delay < 0, "future")
    for name, max_delay in LATENESS_BANDS.items():
        band = band.when(delay <= max_delay, name)
    return records.groupBy(column(by), band.otherwise("later").alias("band")).agg(
        count("*").alias("records"), F.max(delay).alias("max_delay_seconds")
    )


def lateness_report(counts_df: DataFrame, by: str = "producer") -> DataFrame:
    """Add each band's share of its producer's records to the output of ``delay_counts``."""
    share = col("records") / F.sum("records").over(Window.partitionBy(column(by)))
    return counts_df.select(
        column(by), "band", "records", share.alias("record_share"), "max_delay_seconds"
    )


def activity_periods(
    records: DataFrame,
    by: str = "producer",
    arrival_col: str = "arrived_at",
    max_gap_seconds: int = INACTIVITY_SECONDS,
) -> DataFrame:
    """Compute each producer's first and last arrival time per ``period``.

    Each period spans ``max_gap_seconds``, so a longer gap cannot fall within a single period.
    """
    arrival = column(arrival_col)
    return records.groupBy(
        column(by), period_start(arrival, max_gap_seconds).alias("period")
    ).agg(F.min(arrival).alias("first_arrival"), F.max(arrival).alias("last_arrival"))


def inactivity_report(
    periods_df: DataFrame,
    by: str = "producer",
    max_gap_seconds: int = INACTIVITY_SECONDS,
) -> DataFrame:
    """Find gaps longer than ``max_gap_seconds`` in the output of ``activity_periods``.

    ``resumed_at`` is null if the producer is still inactive.
    """
    latest_ts = periods_df.agg(F.max("last_arrival")).scalar()
    resumed_at = lead("first_arrival").over(
        Window.partitionBy(column(by)).orderBy("period")
    )
    return (
        periods_df.filter(column(by).isNotNull())
        .select(
            column(by),
            col("last_arrival").alias("silent_from"),
            resumed_at.alias("resumed_at"),
        )
        .filter(
            seconds_between("silent_from", coalesce("resumed_at", latest_ts))
            > max_gap_seconds
        )
    )


def hourly_key_sketches(
    records: DataFrame, key: str = "id", arrival_col: str = "arrived_at"
) -> DataFrame:
    """Compute the record count and a HyperLogLog sketch of the keys for each hour."""
    return records.groupBy(
        period_start(column(arrival_col), HOUR).alias("hour_start")
    ).agg(
        count("*").alias("records"),
        hll_sketch_agg(sketch_input(key), HLL_LOG_REGISTERS).alias("sketch"),
    )


def working_set_report(hourly_df: DataFrame) -> DataFrame:
    """Estimate hourly and cumulative distinct key counts from ``hourly_key_sketches``.

    The window is unpartitioned, but its input has only one row per hour.
    """
    running_window = Window.orderBy("hour_start").rowsBetween(
        Window.unboundedPreceding, 0
    )
    return hourly_df.select(
        "hour_start",
        "records",
        hll_sketch_estimate("sketch").alias("hour_ids"),
        hll_sketch_estimate(hll_union_agg("sketch").over(running_window)).alias(
            "ids_so_far"
        ),
    )


def frequent_key_sketches(
    records: DataFrame, key: str = "id", min_share: float = HOT_KEY_SHARE
) -> DataFrame:
    """Compute the row count and approximate top-k key counts for each key ``shard``.

    Fewer than 1 / ``min_share`` keys can exceed that share, so the top k include all of them.
    """
    top_keys = call_function(
        "approx_top_k",
        column(key),
        lit(math.ceil(2 / min_share)),
        lit(HOT_KEY_COUNTERS),
    )
    return (
        records.filter(column(key).isNotNull())
        .groupBy(bucket_of([column(key)], HOT_KEY_SHARDS).alias("shard"))
        .agg(count("*").alias("rows"), top_keys.alias("leaders"))
    )


def hot_key_report(
    shards_df: DataFrame, key: str = "id", min_share: float = HOT_KEY_SHARE
) -> DataFrame:
    """Return the keys estimated to account for at least ``min_share`` of all rows.

    ``shards_df`` is the output of ``frequent_key_sketches``.
    """
    return (
        shards_df.select(inline("leaders"))
        .toDF(key, "estimated_rows")
        .withColumn("total_rows", shards_df.agg(F.sum("rows")).scalar())
        .filter(col("estimated_rows") >= min_share * col("total_rows"))
    )
