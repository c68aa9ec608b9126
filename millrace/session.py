"""Spark session configuration. Every job also works with a caller-provided session."""

import re
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import SparkSession

# Unlike the INT96 default, these timestamps have statistics, so time filters skip row groups.
WRITE_SETTINGS = {"spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS"}

# Keep the last value of a duplicate JSON key. By default the whole record is rejected.
JSON_SETTINGS = {"spark.sql.variant.allowDuplicateKeys": "true"}

# IN lists up to this length skip Parquet pages by value; longer lists only by their min/max range.
IN_FILTER_THRESHOLD_SETTING = "spark.sql.parquet.pushdown.inFilterThreshold"

STREAM_SETTINGS = {
    **WRITE_SETTINGS,
    **JSON_SETTINGS,
    IN_FILTER_THRESHOLD_SETTING: "256",
}

# Per-key state outgrows the heap, so use RocksDB. Each batch uploads only its changelog.
DISK_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

RECOMMENDED_SETTINGS = {
    **STREAM_SETTINGS,
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Streams rerun the same plans, and the codegen cache holds only 100 classes by default.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Capturing a call site for each column expression adds significant overhead to short batches.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Artifact isolation gives each stream its own class loader, forcing a full recompile.
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.ui.enabled": "false",
}

# On a local filesystem the default checkpoint manager spawns several processes per rename.
LOCAL_CHECKPOINT_SETTINGS = {
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing"
        ".FileSystemBasedCheckpointFileManager"
    ),
}


class StorageMemory(NamedTuple):
    """Total and used storage memory for cached data, summed across all executors."""

    total_bytes: int
    used_bytes: int

    @property
    def used_pct(self) -> float:
        """The percentage of storage memory in use, from 0 to 100."""
        return 100 * self.used_bytes / self.total_bytes


def build_session(
    app_name: str = "millrace",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a session with the recommended settings, overridden by ``settings``."""
    builder = SparkSession.builder.appName(app_name).config(map=RECOMMENDED_SETTINGS)
    if master:
        builder = builder.master(master)
    if master and is_local(master):
        builder = builder.config(map=LOCAL_CHECKPOINT_SETTINGS)
    return builder.config(map=dict(settings or {})).getOrCreate()


def is_local(master: str) -> bool:
    """Return whether the master URL selects single-process local mode."""
    return master.partition("[")[0] == "local"


def get_unset_defaults(
    spark: SparkSession, defaults: Mapping[str, object]
) -> dict[str, object]:
    """Return the defaults whose keys are not already set on the session."""
    return {
        key: value
        for key, value in defaults.items()
        if spark.conf.get(key, None) is None
    }


@contextmanager
def scoped_settings(
    spark: SparkSession, settings: Mapping[str, object]
) -> Iterator[None]:
    """Temporarily apply SQL settings. Streams started inside the ``with`` block retain them."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, str(value))
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def storage_memory(spark: SparkSession) -> StorageMemory:
    """Return current storage memory, fetched as a string in one JVM call for all executors."""
    memory_status = (
        spark.sparkContext._jsc.sc().getExecutorMemoryStatus().values().mkString()
    )
    sizes = [int(size) for size in re.findall(r"-?\d+", memory_status)]
    total, free = sum(sizes[0::2]), sum(sizes[1::2])
    return StorageMemory(total, total - free)
