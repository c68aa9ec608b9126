"""Tests for stateful streaming steps. Most process each batch twice to simulate a retry."""

import pytest
from pyspark.sql.functions import col, lit

from millrace import (
    AppendTable,
    DimensionCache,
    KeyColumnError,
    KeyedTable,
    NewestWins,
    Replicator,
    SoftDeletes,
    StoredDimension,
    enrich,
)
from millrace.maintenance import (
    merge_batch,
    repair_replica,
    repair_stale,
    repair_unmatched,
    with_match_state,
)
from millrace.operators.replica import stamp
from millrace.streaming.drills import CrashAfterWrite, PlannedCrash
from millrace.streaming.replication import (
    ChangeFilter,
    filter_after_snapshot,
    create_audited_replication_sink,
    load_snapshot,
    route_by_id,
)
from millrace.streaming.totals import create_match_count_sink, match_rate_report
from millrace.streaming.waiting import UnmatchedRecordBuffer, union_records_and_changes
from tests.support import parse_utc, make_batch_id, feed_batches, collect_tuples

VERSIONED_RECORD_SCHEMA = "id string, seq int, value int"


@pytest.fixture
def collection(spark, path):
    return KeyedTable(spark, path("collection"), buckets=1)


@pytest.fixture
def output(spark, path):
    return AppendTable(spark, path("output"))


@pytest.fixture
def known(spark, frame):
    """Return a dimension cache containing only the id 'known'."""
    ids_df = frame("id string", ("known",))
    return DimensionCache(StoredDimension(spark, [], lambda: ids_df), None)


def test_later_batch_takes_precedence_and_null_keys_are_rejected(
    frame, collection, output
):
    first_batch_df = frame(
        VERSIONED_RECORD_SCHEMA, ("a", 9, 1), ("b", 2, 2), ("b", 1, 1), (None, 3, 3)
    )
    replicator = Replicator(collection, ["seq"], rejects=output)
    feed_batches(
        replicator,
        first_batch_df,
        frame(VERSIONED_RECORD_SCHEMA, ("a", 1, None)),
        frame(VERSIONED_RECORD_SCHEMA),
        times=2,
    )
    assert collect_tuples(collection.read()) == [("a", 1, None), ("b", 2, 2)]
    assert collect_tuples(output.read()) == [(None, 3, 3)]
    assert not collection.has(make_batch_id(2))


def test_source_without_key_column_writes_nothing(frame, collection, output, caplog):
    source_df = frame("ID string", ("a",))
    for step in (Replicator(collection), route_by_id(collection, output)):
        with pytest.raises(KeyColumnError):
            feed_batches(step, source_df)
    feed_batches(Replicator(collection, on_missing_key="skip"), source_df)
    assert "no key column id" in caplog.text
    assert collection.is_blank() and output.schema is None


@pytest.mark.parametrize("direction", [1, -1])
def test_keeps_latest_version_regardless_of_arrival_order(frame, collection, direction):
    batches = [
        frame(VERSIONED_RECORD_SCHEMA, ("a", 2, 20), ("b", None, 0)),
        frame(VERSIONED_RECORD_SCHEMA, ("a", 1, 1), ("b", 1, 1)),
    ]
    feed_batches(
        Replicator(NewestWins(collection, ["seq"]), ["seq"]), *batches[::direction]
    )
    assert collect_tuples(collection.read()) == [("a", 2, 20), ("b", 1, 1)]


def test_deleted_document_can_be_reinserted(frame, collection):
    feed_batches(
        Replicator(SoftDeletes(collection, col("value") < 0), ["seq"]),
        frame(VERSIONED_RECORD_SCHEMA, ("a", 1, 1), ("b", 1, 1)),
        frame(VERSIONED_RECORD_SCHEMA, ("a", 2, -1), ("b", 2, -1), ("never", 1, -1)),
        frame(VERSIONED_RECORD_SCHEMA, ("a", 3, None)),
    )
    assert collect_tuples(collection.read()) == [("a", 3, None)]


def test_changes_are_logged_once_despite_crash_between_log_and_upsert(
    frame, collection, output
):
    first_batch_df = frame(
        VERSIONED_RECORD_SCHEMA, ("a", 1, 5), ("a", 2, 5), ("a", 3, None), ("a", 4, 5)
    )
    with pytest.raises(PlannedCrash):
        feed_batches(
            ChangeFilter(collection, CrashAfterWrite(output, 0), ["seq"], ["value"]),
            first_batch_df,
        )
    restarted_filter = ChangeFilter(collection, output, ["seq"], ["value"])
    feed_batches(
        restarted_filter,
        first_batch_df,
        frame(VERSIONED_RECORD_SCHEMA, ("a", 5, 5)),
        times=2,
    )
    logged_changes = collect_tuples(output.read(), "seq", "change_type")
    assert logged_changes == [(1, "insert"), (3, "update"), (4, "update")]
    assert collect_tuples(collection.read()) == [("a", 4, 5)]


def test_each_written_batch_has_one_audit_row(frame, collection, output):
    batches = [
        frame(VERSIONED_RECORD_SCHEMA, ("a", 1, 0), ("a", 2, 0), (None, 3, 0)),
        frame(VERSIONED_RECORD_SCHEMA),
        frame(VERSIONED_RECORD_SCHEMA, ("a", 4, 0), ("b", 5, 0)),
    ]
    feed_batches(
        create_audited_replication_sink(collection, output, ["seq"]),
        *map(stamp, batches),
        times=2,
    )
    counts = collect_tuples(
        output.read(), "input_rows", "rejected", "inserted", "replaced", "superseded"
    )
    assert counts == [(2, 0, 1, 1, 0), (3, 1, 1, 0, 1)]


def test_incremental_read_starts_immediately_after_mid_commit_snapshot(
    frame, collection
):
    commit_time = parse_utc("2025-01-01T00:00:00.000001")
    order_columns = ["at", "seq"]
    source_df = frame(
        "id string, at timestamp, seq int", ("a", commit_time, 1), ("b", commit_time, 2)
    )
    load_snapshot(collection, source_df.filter("seq = 1"), order_columns)
    assert collect_tuples(
        filter_after_snapshot(source_df, collection, order_columns), "id"
    ) == [("b",)]


def test_unmatched_id_is_counted_once_across_batches(frame, known, output):
    def create_batch(*ids):
        rows = [(parse_utc("2025-01-01"), None, key) for key in ids]
        return frame("arrived_at timestamp, producer string, id string", *rows)

    feed_batches(
        create_match_count_sink(known, output),
        create_batch("known", "x", None),
        create_batch("x", "y"),
        times=2,
    )
    report_df = match_rate_report(output.read())
    assert collect_tuples(report_df) == [
        (parse_utc("2025-01-01"), None, 5, 1, 1, 3, 2, 0.2)
    ]


@pytest.fixture
def arrivals(frame):
    """Return a buffer batch factory that takes records and changes as {id: time of day} dicts."""

    def create_batch(arrival_times: dict[str, str], commit_times: dict[str, str]):
        def to_timestamped_rows(times_by_key):
            return [
                (key, parse_utc(f"2025-01-01T{time}"))
                for key, time in times_by_key.items()
            ]

        commits_df = frame(
            "id string, committed_at timestamp", *to_timestamped_rows(commit_times)
        )
        return union_records_and_changes(
            frame(
                "id string, arrived_at timestamp", *to_timestamped_rows(arrival_times)
            ),
            commits_df.selectExpr("*", "1L AS change_id", "false AS is_delete"),
        )

    return create_batch


def test_records_stay_buffered_across_restart_until_deadline(
    spark, path, known, output, arrivals
):
    def create_buffer():
        return UnmatchedRecordBuffer(spark, known, [], path("state"), output)

    early_arrivals = dict.fromkeys(["known", "in-time", "too-late"], "10:00")
    feed_batches(create_buffer(), arrivals(early_arrivals | {"last": "10:20"}, {}))
    assert output.read().isEmpty()
    for _ in range(2):
        create_buffer().write(
            arrivals({}, {"in-time": "10:30", "too-late": "10:30:01"}), make_batch_id(1)
        )
    assert collect_tuples(output.read(), "id", "resolved") == [
        ("in-time", True),
        ("too-late", False),
    ]
    assert [create_buffer().release_all(), create_buffer().release_all()] == [1, 0]


def test_later_records_expire_buffered_records_when_no_changes_arrive(
    spark, path, known, output, arrivals
):
    buffer = UnmatchedRecordBuffer(
        spark, known, [], path("state"), output, max_change_delay=60
    )
    feed_batches(
        buffer, arrivals({"over": "10:00", "not-yet": "10:01", "now": "10:32"}, {})
    )
    assert collect_tuples(output.read(), "id", "released_at") == [
        ("over", parse_utc("2025-01-01T10:30"))
    ]


def test_repeated_merge_leaves_content_unchanged(frame, collection):
    batch_df = frame(VERSIONED_RECORD_SCHEMA, ("a", 1, 1), ("a", 2, None), ("b", 1, 1))
    collection.overwrite(frame(VERSIONED_RECORD_SCHEMA, ("a", 0, 1)))
    for outcomes in (["updated", "inserted"], ["unchanged", "unchanged"]):
        merge_batch(collection, batch_df, ["seq"], ["value"])
        assert collect_tuples(collection.read()) == [
            ("a", 2, None, outcomes[0]),
            ("b", 1, 1, outcomes[1]),
        ]
    with pytest.raises(KeyColumnError):
        merge_batch(collection, batch_df.drop("id"), ["seq"], ["value"])


def test_repair_replica_is_idempotent(frame, collection):
    source_df = frame(
        VERSIONED_RECORD_SCHEMA, ("same", 1, 1), ("differs", 1, None), ("missing", 1, 1)
    )
    collection.overwrite(
        frame("id string, value int", ("same", 1), ("differs", 1), ("extra", 1))
    )
    assert [
        repair_replica(collection, source_df, ["seq"], ["value"]) for _ in range(2)
    ] == [3, 0]


def test_repair_unmatched_is_idempotent_and_skips_matched_rows(frame, collection):
    dimension_schema = "id string, value int"
    records_df = frame("id string", ("early",), ("late",), ("late",), (None,))
    enriched_df = enrich(
        records_df, frame(dimension_schema, ("early", 1)), prefix_all=True
    )
    collection.overwrite(with_match_state(enriched_df))
    late_dimension_df = frame(dimension_schema, ("early", 2), ("late", 2))
    assert [repair_unmatched(collection, late_dimension_df) for _ in range(2)] == [2, 0]
    assert collect_tuples(collection.read(), "dim_value", "match_state") == [
        (None, "unmatched"),
        (1, "matched"),
        (2, "repaired"),
        (2, "repaired"),
    ]


def test_stale_records_are_repaired_once_regardless_of_join_fan_out(spark, path, frame):
    snapshot_df = frame(
        "id string, value int", ("twice", 1), ("twice", 2), ("later", 3)
    )
    changes_df = frame(
        "change_id long, committed_at timestamp, id string, is_delete boolean, value int",
        (1, parse_utc("2025-01-01T11:00"), "twice", False, 9),
        (2, parse_utc("2025-01-01T11:00:01"), "later", True, None),
    )
    timestamps = {
        "loaded_at": parse_utc("2025-01-01T10:00"),
        "batch_clock": parse_utc("2025-01-01T11:00"),
    }
    records_df = frame("id string", ("twice",), ("twice",), ("twice",), ("later",))
    records_df = records_df.withColumns(
        {name: lit(timestamp) for name, timestamp in timestamps.items()}
    )
    table = KeyedTable(spark, path("t"), ["id", "batch_clock"], repeated_keys=True)
    table.write(enrich(records_df, snapshot_df, prefix_all=True))
    assert [repair_stale(table, snapshot_df, changes_df) for _ in range(2)] == [3, 0]
    assert collect_tuples(table.read(), "dim_value", "repaired") == [
        (3, None),
        *[(9, True)] * 3,
    ]
