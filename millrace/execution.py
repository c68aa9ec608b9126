"""Size estimation, partitioning, caching and row counts. These affect execution, never results."""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from threading import Lock

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import expr, spark_partition_id

from millrace.session import scoped_settings, storage_memory
from millrace.workspace import materialize

# Approximate ratio of cached size to compressed Parquet size.
MEMORY_PER_STORED_BYTE = 5

_MIN_SALT_BUCKETS = 64
_SMALL_PARTITION_COUNT = 16
_SMALL_PARTITION_BYTES = 256 << 10

# Spark's scans and rebalancing produce partitions of about this size, and often no smaller.
_FULL_TASK_BYTES = 128 << 20

# Approximate maximum partition size when coalescing many small files.
_COALESCED_TASK_BYTES = 64 << 20

_CACHE_SETTINGS = {
    # Disabling compression halves the time to cache and scan the data.
    "spark.sql.inMemoryColumnarStorage.compressed": "false",
    # Without this, a small result keeps every shuffle partition and writes a file for each.
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
}
_cache_settings_lock = Lock()


def get_parallelism(spark: SparkSession) -> int:
    """Return the number of tasks the cluster can run concurrently."""
    return spark.sparkContext.defaultParallelism


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def get_salt_bucket_count(spark: SparkSession) -> int:
    """Return the salt bucket count for a hot key. It exceeds the task count, as hashes collide."""
    return max(2 * get_shuffle_partitions(spark), _MIN_SALT_BUCKETS)


def fits_broadcast(rows: DataFrame) -> bool:
    """Return whether Spark's size estimate is within the auto-broadcast join threshold."""
    return _get_plan_size_bytes(_get_optimized_plan(rows)) <= _get_broadcast_threshold(
        rows
    )


def estimate_size_bytes(rows: DataFrame) -> int:
    """Return Spark's size estimate, capped at total input size since join estimates multiply."""
    plan = _get_optimized_plan(rows)
    leaves = plan.collectLeaves()
    return min(
        _get_plan_size_bytes(plan),
        sum(_get_plan_size_bytes(leaves.apply(i)) for i in range(leaves.size())),
    )


def is_small(rows: DataFrame) -> bool:
    """Return whether the input is small enough for a single task to process."""
    return estimate_size_bytes(rows) <= _get_broadcast_threshold(rows)


def is_tiny(rows: DataFrame) -> bool:
    """Return whether the input is so small that rebalancing would cost more time than it saves."""
    return 4 * estimate_size_bytes(rows) <= _get_broadcast_threshold(rows)


def is_plain_scan(rows: DataFrame) -> bool:
    """Return whether the plan only scans, filters and projects, so recomputing needs no shuffle."""
    plan = _get_optimized_plan(rows)
    while plan.nodeName() in ("Project", "Filter"):
        plan = plan.child()
    return plan.children().isEmpty()


def has_small_shuffle_partitions(rows: DataFrame) -> bool:
    """Return whether a shuffle would produce many nearly empty partitions."""
    num_partitions = get_shuffle_partitions(rows.sparkSession)
    return (
        num_partitions > _SMALL_PARTITION_COUNT
        and estimate_size_bytes(rows) < num_partitions * _SMALL_PARTITION_BYTES
    )


def materialize_if_large(rows: DataFrame, label: str) -> DataFrame:
    """Materialize the DataFrame to avoid recomputation, unless it is small."""
    return rows if is_small(rows) else materialize(rows, label)


def repartition_for_compute(rows: DataFrame, bytes_per_task: int) -> DataFrame:
    """Repartition for an expensive computation, unless the scan already has suitable parallelism.

    A scan creates a task for every few files, however small. Each task would repeat the setup
    cost and write its own output files, so a batch of small files is coalesced by size.
    """
    if rows.isStreaming:
        return rows
    size_bytes = estimate_size_bytes(rows)
    parallelism = get_parallelism(rows.sparkSession)
    scan_tasks = _get_batch_task_count(rows)
    coalesced_tasks = parallelism * (
        size_bytes // (parallelism * _COALESCED_TASK_BYTES) + 1
    )
    if scan_tasks > 2 * coalesced_tasks:
        # Files are scanned in size order, so coalesced partitions are skewed until shuffled.
        # The always-true filter prevents the optimizer from removing the coalesce.
        coalesced_df = rows.coalesce(2 * coalesced_tasks).filter(
            spark_partition_id() >= 0
        )
        return coalesced_df.repartition(coalesced_tasks)
    target_tasks = min(parallelism, size_bytes // bytes_per_task)
    has_enough_tasks = (
        size_bytes >= parallelism * _FULL_TASK_BYTES or target_tasks <= scan_tasks
    )
    return rows if has_enough_tasks else rows.repartition(target_tasks)


def repartition_by_even_ranges(
    rows: DataFrame, order_by: Sequence[Column | str], num_partitions: int
) -> DataFrame:
    """Range-partition by the sort columns into partitions of roughly equal size.

    The input partition ID breaks ties, so rows with the same sort key can span several partitions.
    """
    tie_break_df = rows.withColumn("_tie_break", spark_partition_id())
    return tie_break_df.repartitionByRange(
        num_partitions, *order_by, "_tie_break"
    ).drop("_tie_break")


def cluster_for_write(
    rows: DataFrame,
    partition_cols: Sequence[str],
    num_output_dirs: int = 64,
    range_cols: Sequence[str] = (),
) -> DataFrame:
    """Cluster rows by output partition, allowing several tasks to write a large partition.

    Rebalancing avoids the sampling pass of range partitioning, but only produces full-size tasks.

    Args:
        range_cols: Secondary sort columns used to split an output partition across tasks.
    """
    parallelism = get_parallelism(rows.sparkSession)
    if is_small(rows):
        return rows.repartition(min(parallelism, num_output_dirs), *partition_cols)
    if _fills_all_cores(rows):
        return rows.hint("rebalance", *partition_cols)
    return repartition_by_even_ranges(rows, [*partition_cols, *range_cols], parallelism)


def should_cache(rows: DataFrame) -> bool:
    """Return whether to cache a batch that is read twice. False if it is small or would spill."""
    max_cacheable_bytes = (
        storage_memory(rows.sparkSession).total_bytes / MEMORY_PER_STORED_BYTE
    )
    return (
        _get_broadcast_threshold(rows)
        < estimate_size_bytes(rows)
        <= max_cacheable_bytes
    )


def persist_uncompressed(
    rows: DataFrame, storage_level: StorageLevel = StorageLevel.MEMORY_AND_DISK_DESER
) -> DataFrame:
    """Persist the DataFrame without compression. Lost partitions are recomputed from lineage."""
    with _cache_settings_lock, scoped_settings(rows.sparkSession, _CACHE_SETTINGS):
        return rows.persist(storage_level)


@contextmanager
def persisted(rows: DataFrame, only_if: bool = True) -> Iterator[DataFrame]:
    """Persist the DataFrame for the duration of a ``with`` block, unless it is already cached."""
    if rows.is_cached or not only_if:
        yield rows
        return
    try:
        yield persist_uncompressed(rows)
    finally:
        rows.unpersist()


def observe_row_count(rows: DataFrame) -> tuple[DataFrame, Callable[[], int]]:
    """Return an observed DataFrame and a function that gets its row count after it is written."""
    observation = Observation()
    return (
        rows.observe(observation, expr("count(1) AS n")),
        lambda: observation.get["n"],
    )


def _fills_all_cores(rows: DataFrame) -> bool:
    return (
        estimate_size_bytes(rows)
        >= get_parallelism(rows.sparkSession) * _FULL_TASK_BYTES
    )


def _get_batch_task_count(rows: DataFrame) -> int:
    """Return the partition count of a micro-batch, which arrives pre-partitioned; otherwise 1."""
    plan = _get_optimized_plan(rows)
    return (
        max(plan.rdd().getNumPartitions(), 1) if plan.nodeName() == "LogicalRDD" else 1
    )


def _get_optimized_plan(rows: DataFrame):
    """Return the optimized plan from the JVM, as PySpark has no public API for plan statistics."""
    return rows._jdf.queryExecution().optimizedPlan()


def _get_plan_size_bytes(plan) -> int:
    return int(plan.stats().sizeInBytes())


def _get_broadcast_threshold(rows: DataFrame) -> int:
    return (
        rows.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
