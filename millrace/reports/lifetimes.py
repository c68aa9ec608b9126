"""Simulate cache TTLs on historical data to measure cache loads and stale results."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    arrays_zip,
    col,
    collect_list,
    count,
    desc,
    explode,
    expr,
    inline,
    isnotnull,
    isnull,
    lit,
    min_by,
    sequence,
    sort_array,
    struct,
    timestamp_seconds,
    try_element_at,
    unix_seconds,
    when,
)

from millrace.execution import is_tiny
from millrace.functions.columns import column
from millrace.functions.time import HALF_HOUR, HOUR, MICROS, period_ceiling, period_end
from millrace.operators.chains import find_reachable_nodes
from millrace.operators.ordered import with_running_aggregates
from millrace.operators.skew import hot_keys, lookup_join
from millrace.operators.versions import ChangeLog
from millrace.reports.log import ATTEMPT_KEY, get_successful_attempts
from millrace.workspace import materialize

CANDIDATE_TTLS = (60, 300, 900, 3600, 14400)

# Maximum number of batches collected into a single array (about 20 MB).
MAX_FOLDED_BATCHES = 500_000

_SIMULATION_KEY = ["run_id", "lifetime_seconds"]


def simulate_cache_ttls(
    log_df: DataFrame,
    ttls: Sequence[int] = CANDIDATE_TTLS,
    max_folded: int = MAX_FOLDED_BATCHES,
) -> DataFrame:
    """Return the simulated ``loads`` and ``stale_batches`` for each run and candidate TTL.

    A batch is stale if its ``table_version`` differs from the last version loaded. Whether a batch
    triggers a load depends on all previous loads. Runs of up to ``max_folded`` batches use a
    sequential fold; longer runs use an equivalent parallel algorithm.
    """
    valid_df = log_df.filter("NOT failed AND table_version IS NOT NULL")
    long_runs = valid_df.groupBy("run_id").count().filter(col("count") > max_folded)
    batches = get_successful_attempts(
        valid_df, "started_at", "table_version"
    ).selectExpr(
        *ATTEMPT_KEY, "unix_micros(started_at) AS time", "table_version AS version"
    )
    distinct_ttls = sorted(set(ttls))
    ttl_col = explode(lit(distinct_ttls).cast("array<int>")).alias("lifetime_seconds")
    if long_runs.isEmpty():
        return _simulate_by_fold(batches, ttl_col)
    long_runs = materialize(long_runs.selectExpr("run_id AS _long"), "long-runs")
    flagged_df = lookup_join(
        materialize(batches, "batches"), long_runs, {"run_id": "_long"}
    )
    return _simulate_by_fold(flagged_df.filter("_long IS NULL"), ttl_col).unionByName(
        _simulate_by_chaining(flagged_df.filter("_long IS NOT NULL"), ttl_col)
    )


def _ttl_micros() -> Column:
    return col("lifetime_seconds").cast("bigint") * MICROS


def _simulate_by_fold(batches: DataFrame, ttl_col: Column) -> DataFrame:
    """Fold over each run's batches in order, once per TTL. The caller must limit the run size."""

    def make_state(
        expiry: Column, version: Column, load_count: Column, stale_count: Column
    ) -> Column:
        return struct(
            expiry.alias("expiry"),
            version.alias("version"),
            load_count.alias("loads"),
            stale_count.alias("stale_batches"),
        )

    def update_state(acc: Column, batch: Column) -> Column:
        is_stale = (batch["version"] != acc["version"]).cast("bigint")
        load_count = acc["loads"]
        stale_count = acc["stale_batches"]
        on_hit = make_state(
            acc["expiry"], acc["version"], load_count, stale_count + is_stale
        )
        on_miss = make_state(
            batch["time"] + _ttl_micros(), batch["version"], load_count + 1, stale_count
        )
        return when(batch["time"] <= acc["expiry"], on_hit).otherwise(on_miss)

    null = lit(None).cast("bigint")
    zero = lit(0).cast("bigint")
    sorted_batches = sort_array(
        collect_list(struct("time", "batch_no", "attempt", "version"))
    )
    return (
        batches.groupBy("run_id")
        .agg(count("*").alias("batches"), sorted_batches.alias("in_order"))
        .select("*", ttl_col)
        .withColumn(
            "walk",
            aggregate("in_order", make_state(null, null, zero, zero), update_state),
        )
        .select(
            "run_id", "lifetime_seconds", "batches", "walk.loads", "walk.stale_batches"
        )
    )


def _simulate_by_chaining(batches: DataFrame, ttl_col: Column) -> DataFrame:
    """Simulate cache loads in parallel as a graph reachability problem.

    Each batch timestamp is a candidate load, with an edge to the load that would follow it. The
    actual loads are those reachable from the run's first timestamp; only their batches are counted.
    """
    first_version = min_by("version", struct("batch_no", "attempt")).alias("version")
    batch_times = materialize(
        batches.groupBy("run_id", "time").agg(first_version), "instants"
    )
    runs = batches.groupBy(col("run_id").alias("_run"))
    runs = materialize(
        runs.agg(expr("min(time) AS start"), expr("count(*) AS batches")), "runs"
    )
    edges = lookup_join(
        _find_next_loads(batch_times, ttl_col), runs, {"run_id": "_run"}
    )
    edges = edges.selectExpr(*_SIMULATION_KEY, "node", "next", "node = start AS chosen")
    loads = find_reachable_nodes(edges, _SIMULATION_KEY).withColumnRenamed(
        "node", "time"
    )
    counts = _count_loads(
        batches, materialize(loads.join(batch_times, ["time", "run_id"]), "loads")
    )
    return counts.join(runs, expr("run_id = _run")).selectExpr(
        *_SIMULATION_KEY, "batches", "loads", "batches - fresh AS stale_batches"
    )


def _find_next_loads(batch_times: DataFrame, ttl_col: Column) -> DataFrame:
    """Map each candidate load (``node``) to the ``next`` batch time strictly after its expiry."""
    candidate_loads = batch_times.select("run_id", col("time").alias("node"), ttl_col)
    timeline = candidate_loads.withColumn(
        "time", col("node") + _ttl_micros()
    ).unionByName(batch_times.select("run_id", "time"), allowMissingColumns=True)
    is_batch = isnull("node")
    aggs = {"next": (F.min, when(is_batch, col("time")))}
    hot_runs = hot_keys(batch_times, ["run_id"], unless=is_tiny)
    edges = with_running_aggregates(
        timeline, ["run_id"], [desc("time"), is_batch], aggs, hot=hot_runs
    )
    return edges.filter(~is_batch)


def _count_loads(batches: DataFrame, loads: DataFrame) -> DataFrame:
    """Count ``loads`` and ``fresh`` batches, which match a load's version within its TTL."""
    bounds = loads.withColumn("expiry", col("time") + _ttl_micros()).selectExpr(
        *_SIMULATION_KEY, "version", "stack(2, time - 1, -1, expiry, 1) AS (time, sign)"
    )
    timeline = bounds.unionByName(
        batches.select("run_id", "version", "time"), allowMissingColumns=True
    )
    is_boundary = isnotnull("sign")
    running_count = {"passed": (F.sum, (~is_boundary).cast("bigint"))}
    return (
        with_running_aggregates(
            timeline, ["run_id", "version"], ["time", is_boundary], running_count
        )
        .filter(is_boundary)
        .groupBy(*_SIMULATION_KEY)
        .agg(expr("count_if(sign = 1) AS loads"), expr("sum(sign * passed) AS fresh"))
    )


def audit_staleness(
    records: DataFrame,
    changes: DataFrame,
    ttl_seconds: int = HOUR,
    batch_seconds: int = HALF_HOUR,
    arrival_col: str = "arrived_at",
    change_log: ChangeLog = ChangeLog(),
) -> DataFrame:
    """Count the records per batch of a recorded stream that would be enriched from stale cache rows.

    A batch runs at the end of each non-empty interval. A record is stale if its key was
    changed after the batch's ``loaded_at`` and no later than its ``batch_clock``.
    """
    batch_time = unix_seconds(period_end(column(arrival_col), batch_seconds)).alias(
        "clock"
    )
    batch_sizes = records.groupBy(batch_time).agg(count("*").alias("records"))
    schedule = materialize(_with_load_schedule(batch_sizes, ttl_seconds), "schedule")
    interval_end = explode(
        sequence(col("loaded") + batch_seconds, "clock", lit(batch_seconds))
    )
    intervals_since_load = schedule.filter("loaded < clock").select(
        "clock", interval_end.alias("_unseen")
    )
    commits = changes.groupBy(
        column(change_log.key),
        unix_seconds(period_ceiling(column(change_log.time), batch_seconds)).alias(
            "interval_end"
        ),
    ).agg(F.min(column(change_log.time)).alias("missed"))
    missed_changes = (
        lookup_join(commits, intervals_since_load, {"interval_end": "_unseen"})
        .groupBy("clock", column(change_log.key))
        .agg(F.min("missed").alias("missed"))
    )
    stale_stats = (
        records.groupBy(batch_time, column(change_log.key))
        .count()
        .join(missed_changes, ["clock", change_log.key])
        .groupBy("clock")
        .agg(
            F.sum("count").alias("stale_records"),
            count("*").alias("stale_ids"),
            F.min("missed").alias("oldest_missed"),
        )
    )
    return (
        schedule.join(stale_stats, "clock", "left")
        .fillna(0, ["stale_records", "stale_ids"])
        .select(
            timestamp_seconds("clock").alias("batch_clock"),
            timestamp_seconds("loaded").alias("loaded_at"),
            "records",
            "stale_records",
            "stale_ids",
            "oldest_missed",
        )
    )


def _with_load_schedule(batches: DataFrame, ttl_seconds: int) -> DataFrame:
    """Add the time of the cache load each batch uses, in a single pass over the batch times.

    The array size is bounded by the time range, not the data volume: 17,520 half-hours a year.
    """

    def append_load_time(acc: Column, batch: Column) -> Column:
        batch_time = batch["clock"]
        last_load = try_element_at(acc, lit(-1))
        load_time = when(batch_time - last_load <= ttl_seconds, last_load).otherwise(
            batch_time
        )
        return array_append(acc, load_time)

    return (
        batches.agg(sort_array(collect_list(struct("clock", "records"))).alias("batch"))
        .withColumn(
            "loaded",
            aggregate("batch", array().cast("array<bigint>"), append_load_time),
        )
        .select(inline(arrays_zip("batch", "loaded")))
        .select("batch.*", "loaded")
    )
