"""Reports on batch failures and the memory pressure that often precedes them."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnotnull, min_by, struct, when

from millrace.execution import materialize_if_large
from millrace.functions.time import seconds_between
from millrace.operators.ordered import with_running_aggregates
from millrace.operators.skew import hot_keys, lookup_join
from millrace.reports.log import get_distinct_attempts


def find_memory_pressure_periods(
    log_df: DataFrame, threshold_pct: float = 80, min_attempts: int = 3
) -> DataFrame:
    """Find periods of consecutive attempts in a run with memory usage above the threshold.

    Attempts without a memory reading are ignored and do not end a period. This is a
    gaps-and-islands query: attempts are grouped by the last prior attempt within the threshold.
    """
    attempts = get_distinct_attempts(
        log_df.dropna(subset=["memory_pct"]), "started_at", "memory_pct", "failed"
    )
    exceeds_threshold = col("memory_pct") > threshold_pct
    sort_key = struct("batch_no", "attempt")
    labelled_df = with_running_aggregates(
        attempts,
        ["run_id"],
        ["batch_no", "attempt"],
        {"last_calm": (F.max, when(~exceeds_threshold, sort_key))},
        hot=hot_keys(log_df, ["run_id"]),
    )
    return (
        labelled_df.filter(exceeds_threshold)
        .groupBy("run_id", "last_calm")
        .agg(
            F.min(struct("batch_no", "attempt", "started_at")).alias("opening"),
            F.max("batch_no").alias("last_batch"),
            count("*").alias("attempts"),
            count_if("failed").alias("failures"),
            F.max("memory_pct").alias("peak_pct"),
        )
        .filter(col("attempts") >= min_attempts)
        .selectExpr(
            "run_id",
            "opening.batch_no AS first_batch",
            "opening.attempt AS first_attempt",
            "last_batch",
            "opening.started_at AS began_at",
            "attempts",
            "failures",
            "peak_pct",
        )
    )


def find_failed_batches(log_df: DataFrame) -> DataFrame:
    """Return each batch that failed at least once, with its first error and time to recovery."""
    batch_key = ["run_id", "batch_no"]
    failures = materialize_if_large(
        get_distinct_attempts(log_df.filter("failed"), "started_at", "error_text")
        .groupBy(batch_key)
        .agg(
            count("*").alias("failures"),
            F.min("attempt").alias("first_attempt"),
            min_by("started_at", "attempt").alias("failed_at"),
            min_by("error_text", "attempt").alias("first_error"),
        ),
        "failures",
    )
    first_failures = failures.selectExpr(
        "run_id AS _run", "batch_no AS _batch", "first_attempt"
    )
    successes = log_df.filter("NOT failed").select(*batch_key, "attempt", "started_at")
    recoveries = (
        lookup_join(successes, first_failures, {"run_id": "_run", "batch_no": "_batch"})
        .filter("attempt > first_attempt")
        .groupBy(batch_key)
        .agg(min_by("started_at", "attempt").alias("recovered_at"))
    )
    return failures.join(recoveries, batch_key, "left").select(
        *batch_key,
        "failures",
        "failed_at",
        "first_error",
        isnotnull("recovered_at").alias("recovered"),
        seconds_between("failed_at", "recovered_at").alias("recovery_seconds"),
    )
