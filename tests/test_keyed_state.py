"""Tests that keyed state survives restarts and that per-batch work does not grow with state size."""

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from millrace import (
    AppendTable,
    DimensionCache,
    KeyedTable,
    NewestWins,
    SoftDeletes,
    StoredDimension,
    drain,
    running,
)
from millrace.session import scoped_settings
from millrace.streaming.dedup import create_dedup_sink, with_new_key_markers
from millrace.streaming.drills import CrashAfterWrite
from millrace.streaming.sync import create_enriched_upsert_sink, track_latest_versions
from millrace.streaming.totals import compute_running_totals
from tests.support import feed_batches, collect_tuples

VERSIONED_RECORD_SCHEMA = "id string, seq int, value int"
STATEFUL_QUERY_OPTIONS = {
    "output_mode": "update",
    "state_on_disk": True,
    "state_partitions": 2,
}


def count_scanned_rows(df: DataFrame) -> int:
    """Execute the DataFrame and return the number of rows its Parquet scans emit before filtering."""
    with scoped_settings(df.sparkSession, {"spark.sql.adaptive.enabled": "false"}):
        df.collect()
    leaves = df._jdf.queryExecution().executedPlan().collectLeaves()
    scans = (leaves.apply(i) for i in range(leaves.size()))
    return sum(
        s.longMetric("numOutputRows").value()
        for s in scans
        if "parquet" in s.nodeName()
    )


def test_lookup_scan_size_does_not_scale_with_table_size(spark, path):
    keys_df = spark.range(0, 20_000, 1000).selectExpr("string(id)")
    scanned_counts = []
    for size in (20_000, 2_000_000):
        table = KeyedTable(spark, path(str(size)))
        table.overwrite(spark.range(size).selectExpr("string(id)", "id AS value"))
        matched_df = table.lookup(keys_df)
        scanned_counts.append(count_scanned_rows(matched_df))
        assert collect_tuples(matched_df, "value") == list(zip(range(0, 20_000, 1000)))
    assert scanned_counts[1] <= 1.5 * scanned_counts[0]


@pytest.mark.parametrize("direction", [1, -1])
def test_versioned_upserts_and_deletes_commute_across_compactions(
    spark, path, frame, direction
):
    table = KeyedTable(spark, path("t"), buckets=1, max_layers=2)
    batches = [
        frame(VERSIONED_RECORD_SCHEMA, ("gone", 1, 1), ("back", 1, 1), ("kept", 4, 4)),
        frame(VERSIONED_RECORD_SCHEMA, ("back", 2, -1), ("kept", None, 0)),
        frame(VERSIONED_RECORD_SCHEMA, ("back", 3, 3)),
        frame(VERSIONED_RECORD_SCHEMA, ("gone", 4, -1), ("kept", 1, -1)),
    ]
    feed_batches(
        NewestWins(SoftDeletes(table, col("value") < 0), ["seq"]), *batches[::direction]
    )
    assert collect_tuples(table.read()) == [("back", 3, 3), ("kept", 4, 4)]
    table.write(frame(VERSIONED_RECORD_SCHEMA, ("kept", 0, 0)))
    assert collect_tuples(table.read()) == [("back", 3, 3), ("kept", 0, 0)]


def test_versioned_upsert_does_not_scan_table(spark, path, frame, monkeypatch):
    table = KeyedTable(spark, path("t"))
    table.overwrite(frame(VERSIONED_RECORD_SCHEMA, ("a", 2, 2)))
    monkeypatch.delattr(KeyedTable, "_scan")
    feed_batches(
        NewestWins(table, ["seq"]),
        frame(VERSIONED_RECORD_SCHEMA, ("a", 1, 1), ("b", 1, 1)),
        times=2,
    )
    monkeypatch.undo()
    assert collect_tuples(table.read()) == [("a", 2, 2), ("b", 1, 1)]


def test_deduplicates_across_crash_and_restart(spark, path, frame):
    source = AppendTable(spark, path("source"))
    output = AppendTable(spark, path("output"))

    def run(sink) -> None:
        dedup_sink = create_dedup_sink(["seq"], sink)
        drain(
            with_new_key_markers(source.stream(), "id"),
            dedup_sink,
            path("checkpoint"),
            **STATEFUL_QUERY_OPTIONS,
        )

    source.write(frame(VERSIONED_RECORD_SCHEMA, ("a", 2, 20), ("a", 1, 10)))
    with pytest.raises(StreamingQueryException, match="PlannedCrash"):
        run(CrashAfterWrite(output, 0))
    source.write(frame(VERSIONED_RECORD_SCHEMA, ("a", 3, 30), ("b", 4, 40)))
    run(output)
    run(output)
    assert collect_tuples(output.read()) == [("a", 1, 10), ("b", 4, 40)]


def test_running_totals_update_state_only_for_keys_in_batch(spark, path):
    source = AppendTable(spark, path("source"))
    totals = KeyedTable(spark, path("totals"))
    records_df = spark.range(5000).selectExpr(
        "id", "1 AS value", "timestamp_seconds(id) AS ts"
    )
    source.write(records_df)
    with running(
        compute_running_totals(source.stream()),
        totals,
        path("checkpoint"),
        **STATEFUL_QUERY_OPTIONS,
    ) as query:
        query.processAllAvailable()
        source.write(records_df.limit(3))
        query.processAllAvailable()
        (state,) = [p for p in query.recentProgress if p.numInputRows][
            -1
        ].stateOperators
    assert (state.numRowsTotal, state.numRowsUpdated) == (5000, 3)
    assert totals.read().filter("records = 2").count() == 3


def test_dimension_change_rewrites_only_affected_document(spark, path, frame):
    records, changes, output = (AppendTable(spark, path(name)) for name in "rcw")
    changes_df = frame(
        "id string, committed_at int, change_id int, is_delete boolean, value int",
        ("a", 1, 7, False, 70),
        ("unheard-of", 1, 8, False, 80),
    )
    changes.prepare(changes_df)
    records.write(frame(VERSIONED_RECORD_SCHEMA, ("a", 1, 1), ("b", 1, 1)))
    dimension = StoredDimension(
        spark, [], lambda: frame("id string, value int", ("a", 10))
    )
    sink = create_enriched_upsert_sink(
        DimensionCache(dimension, None), ["value"], output
    )
    stream_df = track_latest_versions(records.stream(), changes.stream(), ["seq"])
    drain(stream_df, sink, path("checkpoint"), **STATEFUL_QUERY_OPTIONS)
    changes.write(changes_df)
    drain(stream_df, sink, path("checkpoint"), **STATEFUL_QUERY_OPTIONS)
    assert collect_tuples(output.read(), "id", "dim_value") == [
        ("a", 10),
        ("a", 70),
        ("b", None),
    ]
