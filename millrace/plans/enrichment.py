"""Streaming and backfill plans that enrich typed records."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, timestamp_seconds

from millrace.functions.keys import normalized_key
from millrace.functions.time import HOUR, period_end
from millrace.maintenance import repair_unmatched, with_match_state
from millrace.operators.chains import enrich_with_root
from millrace.operators.enrich import enrich
from millrace.operators.join_profile import fan_out_profile
from millrace.operators.keyed import last_per_key
from millrace.operators.skew import hot_keys
from millrace.operators.versions import ChangeLog, enrich_as_of
from millrace.plans.dataset import CUTOVER, PlanRun, due_time_by_cutover, load_tables
from millrace.sinks.base import Sink, Transformed
from millrace.streaming.cache import DimensionCache, Expiring
from millrace.streaming.dedup import create_dedup_sink, with_new_key_markers
from millrace.streaming.drills import CrashAfterWrite, surviving_planned_crash
from millrace.streaming.enrichment import Enricher
from millrace.streaming.runner import AVAILABLE_NOW, drain, running, start_append
from millrace.streaming.sync import create_enriched_upsert_sink, track_latest_versions
from millrace.streaming.waiting import UnmatchedRecordBuffer, union_records_and_changes

_RECORD_COLUMNS = ["record_id", "id", "value"]
_ENTITY_COLUMNS = ["id", "value", "segment"]


def enrich_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill by left-joining all records to entities, keeping every column from both."""
    return enrich(*load_tables(spark, data_dir, "stream_records", "entities"))


def enrich_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich from a static dimension using a single stream-static join into a file sink.

    A stream cannot be sampled, so the hot keys to salt are taken from the records stored so far.
    """
    run = PlanRun(spark, data_dir, "enrich-stream")
    enriched_df = enrich(
        run.stream("stream_records").select(*_RECORD_COLUMNS, "ts"),
        run.table("entities").select(_ENTITY_COLUMNS),
        prefix_all=True,
        records_hot=hot_keys(run.table("stream_records"), ["id"]),
    )
    output_path = run.path("enriched")
    start_append(
        enriched_df, output_path, run.checkpoint, trigger=AVAILABLE_NOW
    ).awaitTermination()
    return spark.read.schema(enriched_df.schema).parquet(output_path)


def enrich_events_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream events as JSON files and enrich them with customer, market segment and nation."""
    run = PlanRun(spark, data_dir, "enrich-events")
    customer_columns = ["c_custkey", "c_name", "c_mktsegment"]
    customer_dim = run.dimension("customer").select(*customer_columns, "c_nationkey")
    nation_dim = run.dimension("nation").select("n_nationkey", "n_name")
    output = run.append_table("enriched")
    sink = Enricher(
        DimensionCache(nation_dim, Expiring(), "n_nationkey"), output, on="c_nationkey"
    )
    sink = Enricher(
        DimensionCache(customer_dim, Expiring(), "c_custkey"), sink, on="user_id"
    )
    events_df = run.table("events").select(
        "event_id", "ts", "user_id", "event_type", "value"
    )
    with run.replay(events_df, timestamp_seconds(lit(0)), format="json") as replay:
        replay.deliver()
        drain(replay.stream(), sink, run.checkpoint)
    return output.read().select(*events_df.columns, *customer_columns, "n_name")


def enrich_multi_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join a stream to the large entity dimension on id and a small catalog on producer and kind."""
    run = PlanRun(spark, data_dir, "enrich-multi")
    entity_cache = DimensionCache(
        run.dimension("entities").select("id", "segment"), Expiring()
    )
    catalog_cache = DimensionCache(
        run.dimension("feed_catalog"), Expiring(), ["producer", "kind"]
    )
    output = run.append_table("enriched")
    records_df = run.stream("stream_records").select(
        *_RECORD_COLUMNS, "producer", "kind"
    )
    drain(
        records_df,
        Enricher(entity_cache, Enricher(catalog_cache, output), prefix_all=True),
        run.checkpoint,
    )
    return output.read().select(
        *records_df.columns, "dim_id", "dim_segment", "unit", "team"
    )


def enrich_one_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich from the latest entity row per id to avoid join fan-out."""

    def get_latest_entities(entities_df: DataFrame) -> DataFrame:
        df = entities_df.select("id", "value", "ts", "segment")
        return last_per_key(df, "id", ["ts", "value", "segment"], count_as="rows")

    run = PlanRun(spark, data_dir, "enrich-one-match")
    entity_cache = DimensionCache(
        run.dimension("entities").transform(get_latest_entities), Expiring()
    )
    output = run.append_table("enriched")
    cleanup_sink = Transformed(
        lambda df: df.fillna(0, ["dim_rows"]).drop("dim_id"), output
    )
    records_df = run.stream("stream_records").select(_RECORD_COLUMNS)
    drain(
        records_df,
        Enricher(entity_cache, cleanup_sink, prefix_all=True),
        run.checkpoint,
    )
    return output.read()


def enrich_normalized_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join on a key normalized for case, padding and Unicode form, and flag exact matches."""

    def with_match_key(df: DataFrame) -> DataFrame:
        return df.withColumn("match_key", normalized_key("id"))

    def flag_exact_matches(df: DataFrame) -> DataFrame:
        return df.withColumn("exact_match", col("id") == col("dim_id")).drop(
            "dim_match_key"
        )

    run = PlanRun(spark, data_dir, "enrich-normalized")
    entity_dim = (
        run.dimension("entities").select(*_ENTITY_COLUMNS).transform(with_match_key)
    )
    output = run.append_table("enriched")
    entity_cache = DimensionCache(entity_dim, Expiring(), "match_key")
    records_df = with_match_key(run.stream("stream_records").select(_RECORD_COLUMNS))
    sink = Enricher(
        entity_cache, Transformed(flag_exact_matches, output), prefix_all=True
    )
    drain(records_df, sink, run.checkpoint)
    return output.read()


def enrich_as_of_event_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill reproducibly using a point-in-time join on each record's event time.

    Records with no event time fall back to their arrival time.
    """
    records_df, entities_df, changes_df = load_tables(
        spark, data_dir, "stream_records", "entities", "entity_changes"
    )
    records_df = records_df.select(
        "record_id", "id", "ts", coalesce("ts", "arrived_at").alias("at")
    )
    return enrich_as_of(
        records_df, entities_df.select(_ENTITY_COLUMNS), changes_df, col("at")
    ).drop("at")


def enrich_repair_unmatched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the enriched records, then repair unmatched ones using late-arriving entities."""
    run = PlanRun(spark, data_dir, "enrich-repair")
    records_df = run.table("stream_records").select(_RECORD_COLUMNS)
    entities_df = run.table("entities").select(_ENTITY_COLUMNS)
    output = run.keyed_table("enriched", repeated_keys=True)
    output.overwrite(with_match_state(enrich(records_df, entities_df, prefix_all=True)))
    change_log = ChangeLog()
    upserts_df = change_log.last_changes(run.table("entity_changes")).filter(
        ~change_log.is_delete
    )
    repair_unmatched(output, upserts_df.select(_ENTITY_COLUMNS))
    return output.read()


def enrich_root_parent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each record with the root of its entity's parent hierarchy."""
    records_df, entities_df = load_tables(spark, data_dir, "stream_records", "entities")
    enriched_df = enrich_with_root(records_df.select("record_id", "id"), entities_df)
    return enriched_df.select("record_id", "id", "outcome", "root_id", "hops")


def join_fan_out_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the enrichment join for fan-out, unmatched keys, skew and output size."""
    return fan_out_profile(*load_tables(spark, data_dir, "stream_records", "entities"))


def enrich_resume_after_stop(
    spark: SparkSession, data_dir: str, cutover: datetime = CUTOVER
) -> DataFrame:
    """Run enrichment three times on one checkpoint, tagging each row with its run number.

    The first run processes records before the cutover. The second processes the rest against the
    updated dimension. The third has no new input.
    """
    run = PlanRun(spark, data_dir, "enrich-resume")
    records_df = run.table("stream_records").select(*_RECORD_COLUMNS, "arrived_at")
    output = run.append_table("enriched")
    with (
        run.replay(
            records_df, due_time_by_cutover("arrived_at", cutover)
        ) as record_replay,
        run.replay(run.table("entity_changes"), lit(cutover)) as change_replay,
    ):
        entity_dim = run.changing_dimension("entities", change_replay).select(
            *_ENTITY_COLUMNS
        )

        def run_once(run_no: int) -> None:
            run_no_sink = Transformed(
                lambda df: df.withColumn("run_no", lit(run_no)), output
            )
            sink = Enricher(
                DimensionCache(entity_dim, Expiring()), run_no_sink, prefix_all=True
            )
            drain(record_replay.stream(), sink, run.checkpoint)

        record_replay.deliver(until=cutover.timestamp())
        run_once(1)
        record_replay.deliver()
        change_replay.deliver()
        run_once(2)
        run_once(3)
    return output.read()


def enrich_replay_after_failure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test recovery from a crash after the third hourly batch is written but before it commits."""
    run = PlanRun(spark, data_dir, "enrich-replay")
    records_df = run.table("stream_records").select(
        *_RECORD_COLUMNS, "ts", "arrived_at"
    )

    def create_sink() -> Sink:
        entity_cache = DimensionCache(
            run.dimension("entities").select("id", "value"), Expiring()
        )
        return Enricher(entity_cache, run.append_table("enriched"), provenance=True)

    with run.replay(records_df, period_end("arrived_at", HOUR)) as replay:
        with surviving_planned_crash():
            run.play(
                replay,
                CrashAfterWrite(
                    create_sink(), batch_no=min(2, len(replay.pending) - 1)
                ),
            )
        run.play(replay, create_sink())
    enriched_df = run.append_table("enriched").read()
    return enriched_df.select(*_RECORD_COLUMNS, "ts", "dim_id", "dim_value", "batch_no")


def stream_dedup_enrich(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich the first delivery of each record, dropping duplicates however late they arrive."""
    run = PlanRun(spark, data_dir, "dedup-enrich")
    entity_cache = DimensionCache(
        run.dimension("entities").select(*_ENTITY_COLUMNS), Expiring()
    )
    output = run.append_table("enriched")
    sink = create_dedup_sink(
        ["arrived_at"], Enricher(entity_cache, output, prefix_all=True)
    )
    records_df = run.table("stream_records").select(
        *_RECORD_COLUMNS, "ts", "arrived_at"
    )
    with run.replay_in_order(records_df, "arrived_at") as replay:
        run.play_stateful(
            with_new_key_markers(replay.stream(), "record_id"), sink, replay
        )
    return output.read()


def enriched_documents_sync(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert one document per id whenever a newer record arrives or its entity changes."""
    run = PlanRun(spark, data_dir, "documents-sync")
    entity_dim = run.dimension("entities").transform(
        lambda df: last_per_key(
            df.select(*_ENTITY_COLUMNS, "ts"), "id", ["ts", "value", "segment"]
        )
    )
    collection = run.keyed_table("collection")
    sink = create_enriched_upsert_sink(
        DimensionCache(entity_dim, Expiring()), ["value", "segment"], collection
    )
    records_df = run.table("stream_records").select(
        *_RECORD_COLUMNS, "ts", "arrived_at"
    )
    with (
        run.replay_in_order(records_df, "arrived_at", batches=3) as record_replay,
        run.replay_in_order(
            run.table("entity_changes"), "committed_at", batches=3
        ) as change_replay,
    ):
        latest_df = track_latest_versions(
            record_replay.stream(),
            change_replay.stream(),
            ["ts", "record_id", "arrived_at"],
        )
        run.play_stateful(latest_df, sink, record_replay, change_replay)
    return collection.read().select(
        "id",
        "record_id",
        "value",
        "ts",
        "matched",
        "dim_value",
        "dim_segment",
        "change_id",
    )


def stream_wait_for_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return records with an unknown id after buffering up to 30 minutes for a late entity."""
    run = PlanRun(spark, data_dir, "wait-for-dimension")
    known_ids_cache = DimensionCache(
        run.dimension("entities").distinct_keys("id"), Expiring()
    )
    output = run.append_table("released")
    buffer = UnmatchedRecordBuffer(
        spark, known_ids_cache, ["value", "segment"], run.path("state"), output
    )
    records_df = run.table("stream_records").select("record_id", "id", "arrived_at")
    with (
        run.replay_in_order(records_df, "arrived_at") as record_replay,
        run.replay_in_order(
            run.table("entity_changes"), "committed_at"
        ) as change_replay,
        running(
            union_records_and_changes(record_replay.stream(), change_replay.stream()),
            buffer,
            run.checkpoint,
        ) as query,
    ):
        while record_replay.pending or change_replay.pending:
            change_replay.deliver_next()
            record_replay.deliver_next()
            query.processAllAvailable()
    buffer.release_all()
    return output.read()
