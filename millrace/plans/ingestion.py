"""Plans that ingest raw JSON lines."""

from dataclasses import replace
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, regexp_extract
from pyspark.sql.types import StructType

from millrace.jobs import start_enrichment, start_ingestion, start_replication
from millrace.operators.json_lines import explode_rescued, promote_rescued
from millrace.operators.landing import audit_files, detect_schema_drift
from millrace.plans.dataset import (
    CUTOVER,
    RECORD_FIELDS,
    PlanRun,
    due_time_by_cutover,
    load_tables,
)
from millrace.schemas import empty_frame
from millrace.sinks.append_table import AppendTable
from millrace.sources.json_files import SOURCE_FILE, JsonFields, StreamSchema
from millrace.sources.replay import Replay
from millrace.sources.tables import read_table
from millrace.streaming.cache import DEFAULT_LIFETIME_SECONDS
from millrace.streaming.drills import CrashAfterWrite, surviving_planned_crash
from millrace.streaming.ingestion import JsonDecoder, SchemaTracker
from millrace.streaming.runner import AVAILABLE_NOW, drain, stopping

_LINE_KEY = ["file_id", "line_no"]
_RECORD_COLUMNS = ["record_id", "id", "value", "ts", "kind"]
_ENTITY_COLUMNS = ["dim_id", "dim_value", "dim_ts", "dim_segment"]
_NESTED_FIELDS = (
    "note string, geo struct<lat: double, lon: double>, flags array<string>"
)
_FIXED_FIELDS = replace(RECORD_FIELDS, infer="never")
_LENIENT_FIELDS = replace(_FIXED_FIELDS, strict=())


def enrich_json_cached(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich incoming JSON files from entities cached for an hour, with schema evolution.

    ``channel`` and ``score`` become columns when they first arrive, and are null in earlier rows.
    """
    run = PlanRun(spark, data_dir, "enrich-json-cached")
    enriched_df = _enrich_json(run, RECORD_FIELDS, hold=DEFAULT_LIFETIME_SECONDS)
    schema_hints_df = empty_frame(spark, StructType.fromDDL(RECORD_FIELDS.hints))
    enriched_df = enriched_df.unionByName(schema_hints_df, allowMissingColumns=True)
    return enriched_df.select(
        *_RECORD_COLUMNS, *schema_hints_df.columns, *_ENTITY_COLUMNS
    )


def enrich_json_uncached(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich incoming JSON files into a fixed-schema table, reloading entities for each batch."""
    run = PlanRun(spark, data_dir, "enrich-json-uncached")
    enriched_df = _enrich_json(run, _FIXED_FIELDS, hold=None)
    return enriched_df.select(*_RECORD_COLUMNS, *_ENTITY_COLUMNS)


def _enrich_json(run: PlanRun, fields: JsonFields, hold: int | None) -> DataFrame:
    output_path = run.path("enriched")
    with run.replay_in_order(
        run.table("landing_lines"), "arrived_at", format="text"
    ) as replay:
        job_args = replay.inbox, run.dimension("entities"), output_path, run.checkpoint
        with stopping(
            start_enrichment(run.spark, *job_args, fields=fields, hold=hold)
        ) as query:
            replay.play(query)
    return read_table(run.spark, output_path)


def enrich_into_format(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test recovery by enriching JSON files into ORC and JSON tables, failing one batch in each."""
    run = PlanRun(spark, data_dir, "enrich-into-format")
    with run.replay_in_order(
        run.table("landing_lines"), "arrived_at", format="text"
    ) as replay:
        orc_df, json_df = (
            _enrich_with_restart(run, replay, format) for format in ("orc", "json")
        )
    return orc_df.unionByName(json_df)


def _enrich_with_restart(run: PlanRun, replay: Replay, format: str) -> DataFrame:
    table = run.append_table(f"{format}/enriched", format=format)
    start_query = partial(
        start_enrichment,
        run.spark,
        replay.inbox,
        run.dimension("entities"),
        checkpoint_path=run.path(f"{format}/checkpoint"),
        quarantine_path=run.path(f"{format}/quarantine"),
        fields=_FIXED_FIELDS,
    )
    replay.rewind()
    with (
        surviving_planned_crash(),
        stopping(start_query(CrashAfterWrite(table, 0))) as query,
    ):
        replay.play(query)
    with stopping(start_query(table.path, output_format=format)) as query:
        replay.play(query)
    dim_columns = ["dim_id", "dim_value", "dim_segment", "dim_credit", "dim_tags"]
    enriched_df = table.read().withColumn("table_format", lit(format))
    return enriched_df.select(
        "table_format", "record_id", "id", "value", "ts", *dim_columns
    )


def enrich_then_replicate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich JSON files into a table, and stream it to replicate the latest document per id."""
    run = PlanRun(spark, data_dir, "enrich-then-replicate")
    enriched_path = run.path("enriched")
    collection = run.keyed_table("collection")
    order_columns = ["ts", "record_id", "value", "dim_ts", "dim_value"]
    with run.replay_in_order(
        run.table("landing_lines"), "arrived_at", format="text"
    ) as replay:
        enrichment_query = start_enrichment(
            spark,
            replay.inbox,
            run.dimension("entities"),
            enriched_path,
            run.path("enrichment-checkpoint"),
            fields=_FIXED_FIELDS,
        )
        with stopping(enrichment_query):
            replication_query = start_replication(
                spark,
                enriched_path,
                collection,
                run.path("replication-checkpoint"),
                order_by=order_columns,
                trigger=None,
            )
            with stopping(replication_query):
                replay.play(enrichment_query)
                replication_query.processAllAvailable()
    return collection.read().select(
        "id", "record_id", "value", "ts", "dim_value", "dim_ts"
    )


def json_stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return valid landing file lines as typed rows, with nested fields and source file id."""
    run = _ingest_files(spark, data_dir)
    ingested_df = _with_file_id(read_table(spark, run.path("landed")))
    return ingested_df.select(
        "file_id", *_RECORD_COLUMNS, "note", "geo.lat", "geo.lon", "flags"
    )


def json_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return quarantined lines with their source file id and rejection reason."""
    run = _ingest_files(spark, data_dir)
    quarantined_df = _with_file_id(read_table(spark, run.path("quarantine")))
    return quarantined_df.select("file_id", "raw_line", "reason")


def _ingest_files(spark: SparkSession, data_dir: str) -> PlanRun:
    """Ingest one file per ``file_id``, restarting the job for each batch of new files."""
    run = PlanRun(spark, data_dir, "land-files")
    fields = replace(
        _FIXED_FIELDS, declared=f"{RECORD_FIELDS.declared}, {_NESTED_FIELDS}"
    )
    lines_df = run.table("landing_lines")
    with (
        run.replay_in_order(
            lines_df, "arrived_at", format="text", files_by=["file_id"]
        ) as replay,
        run.listing_many_files(),
    ):
        for _ in range(max(len(replay.pending), 1)):
            replay.deliver_next()
            start_ingestion(
                spark,
                replay.inbox,
                run.path("landed"),
                run.checkpoint,
                fields=fields,
                quarantine_path=run.path("quarantine"),
                trigger=AVAILABLE_NOW,
            ).awaitTermination()
    return run


def _with_file_id(df: DataFrame) -> DataFrame:
    file_id = regexp_extract(SOURCE_FILE, r"/file_id=(-?\d+)[/.][^/]+$", 1)
    return df.withColumn("file_id", file_id.cast("bigint"))


def json_schema_tracking(
    spark: SparkSession, data_dir: str, cutover: datetime = CUTOVER
) -> DataFrame:
    """Return each observed field and its inferred type, persisted across a job restart."""
    run = PlanRun(spark, data_dir, "schema-tracking")
    lines_df = run.table("landing_lines").select("arrived_at", "raw_line")
    with run.replay(lines_df, due_time_by_cutover("arrived_at", cutover)) as replay:
        for run_no, until in enumerate([cutover.timestamp(), float("inf")], start=1):
            replay.deliver(until)
            schema = StreamSchema(spark, run.path("schema"), run_no=run_no)
            drain(replay.stream(), SchemaTracker(schema, "arrived_at"), run.checkpoint)
    return schema.observed()


def json_rescued_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return fields outside the fixed schema, read from the rescued data stored with each row."""
    run = PlanRun(spark, data_dir, "rescued-fields")
    valid_table, _ = _decode(
        run, "landing", run.stream("landing_lines"), _LENIENT_FIELDS
    )
    return explode_rescued(valid_table.read(), *_LINE_KEY).filter(
        ~col("field").isin(_RECORD_COLUMNS)
    )


def json_promote_rescued(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the ``channel`` and ``score`` columns from data rescued under a fixed schema."""
    run = PlanRun(spark, data_dir, "promote-rescued")
    valid_table, _ = _decode(run, "landing", run.stream("landing_lines"), _FIXED_FIELDS)
    promoted_schema = StructType.fromDDL(RECORD_FIELDS.hints)
    promoted_df = run.store(
        promote_rescued(valid_table.read(), promoted_schema), "widened"
    )
    return promoted_df.select(*_LINE_KEY, *_RECORD_COLUMNS, *promoted_schema.names)


def json_quarantine_recover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reprocess the quarantine leniently to recover lines rejected only for an invalid value.

    Invalid values are read as null and rescued. ``rejected_as`` is the original rejection reason.
    """
    run = PlanRun(spark, data_dir, "quarantine-recover")
    _, quarantine_table = _decode(
        run, "landing", run.stream("landing_lines"), _FIXED_FIELDS
    )
    rejected_df = quarantine_table.stream().withColumnRenamed("reason", "rejected_as")
    recovered_table, _ = _decode(run, "recovery", rejected_df, _LENIENT_FIELDS)
    return recovered_table.read().select(*_LINE_KEY, "rejected_as", *_RECORD_COLUMNS)


def _decode(
    run: PlanRun, stage: str, lines: DataFrame, fields: JsonFields
) -> tuple[AppendTable, AppendTable]:
    """Parse a stream of JSON lines into a table of valid rows and a quarantine table."""
    schema = StreamSchema(run.spark, run.path(f"{stage}/schema"), fields)
    valid_table = run.append_table(f"{stage}/good")
    quarantine_table = run.append_table(f"{stage}/bad")
    drain(
        lines,
        JsonDecoder(schema, valid_table, quarantine_table),
        run.path(f"{stage}/checkpoint"),
    )
    return valid_table, quarantine_table


def json_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report field types per producer, when each was first seen, and any type conflicts."""
    return detect_schema_drift(
        *load_tables(spark, data_dir, "landing_files", "landing_lines")
    )


def landing_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile landing files with their lines to find empty, partially read and resent files."""
    return audit_files(*load_tables(spark, data_dir, "landing_files", "landing_lines"))
