"""Plans that write, rewrite and maintain stored tables."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnotnull, lit, unix_seconds

from millrace.functions.time import HALF_HOUR, period_start, utc_date
from millrace.operators.versions import (
    ChangeLog,
    get_keys_changed_since,
    build_version_history,
)
from millrace.plans.dataset import CUTOVER, PlanRun, load_tables
from millrace.sinks.bulk import TARGET_FILE_BYTES, compact_table, write_by_key
from millrace.sinks.documents import DocumentFolder
from millrace.streaming.replication import Replicator, SoftDeletes

_SOURCE_COLUMNS = ["row_id", "id", "value", "ts", "status", "amount"]
_ENTITY_COLUMNS = ["id", "value", "segment"]


def dimension_table_write(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the dimension table in one batch and read it back by path."""
    run = PlanRun(spark, data_dir, "dimension-write")
    return run.store(run.table("entities"), "entities").select(
        *[
            "id",
            "value",
            "ts",
            "segment",
            "display_name",
            "parent_id",
            "credit",
            "opened_on",
        ],
        "tags",
        isnotnull("address").alias("has_address"),
        "address.city",
        "address.postcode",
        "serial_code",
        "profile",
    )


def output_compaction(
    spark: SparkSession, data_dir: str, target_file_bytes: int = TARGET_FILE_BYTES
) -> DataFrame:
    """Compact a table's small half-hourly files into large files partitioned by event date."""
    run = PlanRun(spark, data_dir, "compaction")
    half_hour = unix_seconds(period_start("arrived_at", HALF_HOUR))
    source_table = run.append_table("appended", split_by={"half_hour": half_hour})
    source_table.write(run.table("stream_records"))
    return compact_table(
        spark,
        source_table.path,
        run.path("compacted"),
        partition_by={"event_date": utc_date("ts")},
        sort_by=["ts"],
        target_file_bytes=target_file_bytes,
    )


def key_partitioned_write(
    spark: SparkSession, data_dir: str, buckets: int = 64
) -> DataFrame:
    """Bulk-write the source rows so that rows with the same id share a ``bucket`` partition."""
    run = PlanRun(spark, data_dir, "key-partitioned")
    valid_rows = _quarantine_null_keys(run)
    write_by_key(valid_rows, run.path("placed"), "id", buckets)
    schema = valid_rows.withColumn("bucket", lit(0)).schema
    return (
        spark.read.schema(schema)
        .parquet(run.path("placed"))
        .select(*_SOURCE_COLUMNS, "bucket")
    )


def document_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the source rows as JSON documents and parse them back into columns."""
    run = PlanRun(spark, data_dir, "document-export")
    valid_rows = _quarantine_null_keys(run)
    folder = DocumentFolder(spark, run.path("export"), "telemetry", "documents")
    folder.write(valid_rows)
    return folder.read(valid_rows.schema).select(
        *_SOURCE_COLUMNS, "tags", "address.city", "memo", "doc"
    )


def _quarantine_null_keys(run: PlanRun) -> DataFrame:
    """Write source rows with a null id to the quarantine table and return the remaining rows."""
    rows = run.table("source_rows")
    run.append_table("quarantine").write(rows.filter("id IS NULL"))
    return rows.filter("id IS NOT NULL")


def dimension_apply_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge a CDC stream of inserts, updates and deletes into the dimension table."""
    run = PlanRun(spark, data_dir, "apply-changes")
    change_log = ChangeLog()
    snapshot = run.table("entities").select("id", "value", "ts", "segment")
    dimension = run.keyed_table("entities", repeated_keys=True)
    dimension.overwrite(snapshot)
    with run.replay_in_order(run.table("entity_changes"), change_log.time) as replay:
        run.play(
            replay,
            Replicator(SoftDeletes(dimension, change_log.is_delete), change_log.order),
        )
    return dimension.read().select(*snapshot.columns, change_log.position)


def dimension_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the dimension's SCD Type 2 history with validity intervals for point-in-time reads."""
    run = PlanRun(spark, data_dir, "dimension-history")
    history = build_version_history(
        run.table("entities").select(_ENTITY_COLUMNS), run.table("entity_changes")
    )
    return run.store(history, "history").select(
        "id", "change_id", "value", "segment", "valid_from", "valid_to", "is_current"
    )


def dimension_snapshot_diff(
    spark: SparkSession, data_dir: str, snapshot_time: datetime = CUTOVER
) -> DataFrame:
    """Find ids whose value or segment differs between a snapshot and the current dimension."""
    entities, changes = load_tables(spark, data_dir, "entities", "entity_changes")
    return get_keys_changed_since(
        entities.select(_ENTITY_COLUMNS), changes, snapshot_time
    ).selectExpr(
        "id",
        "change_type",
        "old_rows",
        "new.value AS new_value",
        "new.segment AS new_segment",
    )
