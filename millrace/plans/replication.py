"""Plans that replicate the append-only ``source_rows`` table to a keyed collection and verify it."""

from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, lit, lower

from millrace.functions.keys import ACCEPTED
from millrace.jobs import start_replication
from millrace.maintenance import merge_batch, repair_replica
from millrace.operators.replica import (
    PROCESSED_AT_COLUMN,
    compute_backlog,
    get_top_keys_by_writes,
    reconcile,
    stamp,
)
from millrace.plans.dataset import (
    COMMIT_ORDER,
    CUTOVER,
    DOCUMENT_CONTENT,
    PlanRun,
    due_time_by_cutover,
    table,
    load_tables,
)
from millrace.sinks.base import FanOut, Sink, Transformed
from millrace.sources.replay import stage_commits
from millrace.streaming.drills import CrashAfterWrite, surviving_planned_crash
from millrace.streaming.replication import (
    ChangeFilter,
    NewestWins,
    Replicator,
    SoftDeletes,
    filter_after_snapshot,
    load_snapshot,
    route_by_id,
)
from millrace.streaming.runner import AVAILABLE_NOW, drain, stopping

_DOCUMENT_COLUMNS = ["id", "value", "ts", "status", "amount"]


def replicate_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replicate the source, flagging documents whose processing timestamp was set by this run."""
    run = PlanRun(spark, data_dir, "replicate")
    collection = run.starting_collection()
    started_at = datetime.now(UTC).replace(microsecond=0)
    with run.replay_in_order(run.table("source_rows"), "committed_at") as source:
        source.deliver_next()
        query = start_replication(
            spark,
            source.inbox,
            collection,
            run.checkpoint,
            order_by=COMMIT_ORDER,
            trigger="20 milliseconds",
            source_schema=source.schema,
            source_options={"recursiveFileLookup": "true"},
        )
        with stopping(query):
            source.play(query)
    is_written_by_run = isnotnull("row_id") & (
        col(PROCESSED_AT_COLUMN) >= lit(started_at)
    )
    return collection.read().select(
        *_DOCUMENT_COLUMNS,
        "tags",
        "address.city",
        "memo",
        is_written_by_run.alias("restamped")
    )


def replicate_catch_up(
    spark: SparkSession, data_dir: str, commits_per_batch: int = 60
) -> DataFrame:
    """Backfill the source in rate-limited batches with one restart, and return the progress log."""
    run = PlanRun(spark, data_dir, "catch-up")
    commits = stage_commits(
        run.table("source_rows"), "committed_at", run.path("source")
    )
    # Disable the file listing cache, which yields an undersized batch whenever it is exhausted.
    options = {
        "maxFilesPerTrigger": commits_per_batch,
        "maxCachedFiles": 0,
        "recursiveFileLookup": True,
    }
    start_query = partial(
        start_replication,
        spark,
        run.path("source"),
        run.path("collection"),
        run.checkpoint,
        order_by=COMMIT_ORDER,
        progress_path=run.path("progress"),
        commit_time="committed_at",
        source_options=options,
    )
    with run.listing_many_files():
        with stopping(start_query(trigger="1 day")) as query:
            while commits and not query.lastProgress:
                query.awaitTermination(0.05)
        start_query(trigger=AVAILABLE_NOW).awaitTermination()
    return run.append_table("progress").read()


def replicate_restart_after_failure(
    spark: SparkSession, data_dir: str, cutover: datetime = CUTOVER
) -> DataFrame:
    """Inject a failure in run 1's first batch after the cutover, then recover in run 2.

    ``run_no`` is the run that last wrote the document, or 0 if neither did.
    """
    run = PlanRun(spark, data_dir, "replicate-restart")
    collection = run.starting_collection()

    def create_sink(run_no: int) -> Sink:
        replicator = Replicator(run.keyed_table("collection"), COMMIT_ORDER)
        return Transformed(lambda df: df.withColumn("run_no", lit(run_no)), replicator)

    with run.replay(
        run.table("source_rows"), due_time_by_cutover("committed_at", cutover)
    ) as replay:
        batches_before_cutover = sum(
            due_time <= cutover.timestamp() for due_time in replay.pending
        )
        with surviving_planned_crash():
            run.play(
                replay,
                CrashAfterWrite(create_sink(1), batches_before_cutover),
                stamped=True,
            )
        run.play(replay, create_sink(2), stamped=True)
    return (
        collection.read()
        .select(*_DOCUMENT_COLUMNS, "row_id", "run_no")
        .fillna(0, ["run_no"])
    )


def keyed_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the whole source in one batch and return each document with its ``outcome``."""
    run = PlanRun(spark, data_dir, "keyed-upsert")
    collection = run.starting_collection()
    merge_batch(collection, run.table("source_rows"), COMMIT_ORDER, DOCUMENT_CONTENT)
    return (
        collection.read()
        .select("id", *DOCUMENT_CONTENT, "outcome")
        .fillna("kept", ["outcome"])
    )


def upsert_newest_wins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert by event time so a late-arriving older version never overwrites a newer document."""
    run = PlanRun(spark, data_dir, "newest-wins")
    collection = run.starting_collection()
    event_time_order = ["ts", *COMMIT_ORDER]
    sink = Replicator(NewestWins(collection, event_time_order), event_time_order)
    drain(stamp(run.stream("source_rows")), sink, run.checkpoint)
    return collection.read().select(*_DOCUMENT_COLUMNS, "row_id")


def replicate_with_deletes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replicate the source, removing documents whose latest version has the status 'deleted'."""
    run = PlanRun(spark, data_dir, "replicate-deletes")
    collection = run.starting_collection()
    sink = Replicator(
        SoftDeletes(collection, lower("status") == "deleted"), COMMIT_ORDER
    )
    with run.replay_in_order(run.table("source_rows"), "committed_at") as replay:
        run.play(replay, sink, stamped=True)
    collection.compact()
    collection.vacuum()
    return collection.read().select(*_DOCUMENT_COLUMNS, "row_id")


def replicate_changed_only(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replicate only the source rows that change a document, and return the change log."""
    run = PlanRun(spark, data_dir, "replicate-changes")
    changes = run.append_table("changes")
    sink = ChangeFilter(
        run.starting_collection(), changes, COMMIT_ORDER, DOCUMENT_CONTENT
    )
    with run.replay_in_order(run.table("source_rows"), "committed_at") as replay:
        run.play(replay, sink, stamped=True)
    return changes.read().selectExpr(
        "row_id",
        "id",
        "change_type",
        "previous.value AS old_value",
        "value AS new_value",
        "previous.status AS old_status",
        "status AS new_status",
    )


def replicate_snapshot_then_tail(
    spark: SparkSession, data_dir: str, cutover: datetime = CUTOVER
) -> DataFrame:
    """Rebuild the collection from a snapshot taken at the cutover, then stream later appends."""
    run = PlanRun(spark, data_dir, "snapshot-then-tail")
    collection = run.starting_collection()
    with run.replay(
        run.table("source_rows"), due_time_by_cutover("committed_at", cutover)
    ) as source:
        source.deliver(until=cutover.timestamp())
        snapshot = source.read().withColumn("phase", lit("snapshot"))
        load_snapshot(collection, snapshot, COMMIT_ORDER)
        source.deliver()
        incremental_rows = filter_after_snapshot(
            source.stream(), collection, COMMIT_ORDER
        )
        incremental_rows = stamp(incremental_rows.withColumn("phase", lit("tail")))
        drain(incremental_rows, Replicator(collection, COMMIT_ORDER), run.checkpoint)
    return collection.read().select(*_DOCUMENT_COLUMNS, "row_id", "phase")


def replicate_two_sinks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fan out to an archive and a collection, recovering from a failure injected between writes."""
    run = PlanRun(spark, data_dir, "two-sinks")
    archive = run.append_table("archive")
    collection = run.keyed_table("collection")
    replicator = Replicator(collection, COMMIT_ORDER)
    with run.replay_in_order(run.table("source_rows"), "committed_at") as replay:
        failing_archive = CrashAfterWrite(archive, batch_no=len(replay.pending) - 1)
        with surviving_planned_crash():
            run.play(replay, FanOut(failing_archive, replicator), stamped=True)
        run.play(replay, FanOut(archive, replicator), stamped=True)
    archived = archive.read().select(
        lit("archive").alias("sink"), "row_id", *_DOCUMENT_COLUMNS
    )
    current = collection.read().select(
        lit("collection").alias("sink"), "row_id", *_DOCUMENT_COLUMNS
    )
    return archived.unionByName(current)


def replicate_key_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route source rows by whether their id is a valid document key, and return each result."""
    run = PlanRun(spark, data_dir, "key-validation")
    accepted = run.append_table("accepted")
    rejected = run.append_table("rejects")
    drain(run.stream("source_rows"), route_by_id(accepted, rejected), run.checkpoint)
    routed = (
        accepted.read()
        .withColumn("verdict", lit(ACCEPTED))
        .unionByName(rejected.read())
    )
    return routed.select("row_id", "id", "verdict")


def replica_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find documents that are missing, extra or different from their latest source row."""
    source, documents = load_tables(spark, data_dir, "source_rows", "replica_docs")
    mismatches = reconcile(source, documents, "id", COMMIT_ORDER, DOCUMENT_CONTENT)
    return mismatches.select("id", "problem", "row_id", "differing")


def replica_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair the collection and return it, labeling repaired documents with their mismatch type."""
    run = PlanRun(spark, data_dir, "replica-repair")
    collection = run.starting_collection()
    repair_replica(collection, run.table("source_rows"), COMMIT_ORDER, DOCUMENT_CONTENT)
    return collection.read().select(
        *_DOCUMENT_COLUMNS, "tags", "address.city", "memo", "problem"
    )


def replica_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ids with unprocessed commits and their replication lag."""
    return compute_backlog(*load_tables(spark, data_dir, "source_rows", "replica_docs"))


def replica_hot_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 100 ids by peak document store writes within a one-minute trigger."""
    return get_top_keys_by_writes(table(spark, data_dir, "source_rows"))
