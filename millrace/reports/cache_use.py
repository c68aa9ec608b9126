"""Reports on dimension cache usage per run."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    isnotnull,
    isnull,
    struct,
    try_divide,
    when,
)

from millrace.operators.ordered import with_running_aggregates
from millrace.operators.skew import hot_keys
from millrace.reports.log import get_distinct_attempts, with_run_columns


def compute_hit_rates(log: DataFrame, runs: DataFrame) -> DataFrame:
    """Compute hits, loads, attempts with no cache status, and hit rate for each run in ``runs``."""
    is_hit = col("cache_hit")
    counts = (
        get_distinct_attempts(log, "cache_hit")
        .groupBy("run_id")
        .agg(
            count_if(is_hit).alias("hits"),
            count_if(~is_hit).alias("loads"),
            count_if(is_hit.isNull()).alias("unreported"),
        )
    )
    return (
        runs.select("run_id", "cache_mode")
        .join(counts, "run_id", "left")
        .fillna(0, ["hits", "loads", "unreported"])
        .withColumn("hit_rate", try_divide("hits", col("hits") + col("loads")))
    )


def build_load_history(log: DataFrame, runs: DataFrame) -> DataFrame:
    """List cached runs' loads with their ``cause``, hits served and whether the table changed."""
    cached_log = with_run_columns(
        log.dropna(subset=["cache_hit"]), runs, "cache_mode"
    ).filter(col("cache_mode") == "cached")
    is_load = ~col("cache_hit")
    attempt = struct("batch_no", "attempt", "started_at", "table_version")
    ordered = with_running_aggregates(
        get_distinct_attempts(cached_log, "started_at", "cache_hit", "table_version"),
        ["run_id"],
        ["batch_no", "attempt"],
        {"earlier_load": (F.max, when(is_load, attempt))},
        hot=hot_keys(log, ["run_id"]),
    )
    previous_load = col("earlier_load")
    loads = ordered.groupBy(
        "run_id", when(is_load, attempt).otherwise(previous_load).alias("load")
    ).agg(
        count_if("cache_hit").alias("hits_served"),
        F.max(when(is_load, previous_load["started_at"])).alias("previous_load_at"),
        F.max(when(is_load, previous_load["table_version"])).alias("previous_version"),
    )
    cause = (
        when(isnull("previous_load_at"), "first")
        .when(col("load.attempt") > 1, "restart")
        .otherwise("expiry")
    )
    return loads.filter(isnotnull("load")).select(
        "run_id",
        "load.batch_no",
        "load.attempt",
        col("load.started_at").alias("loaded_at"),
        "previous_load_at",
        cause.alias("cause"),
        "hits_served",
        (col("load.table_version") != col("previous_version")).alias("table_changed"),
    )
