"""End-to-end tests of the built-in streaming jobs on file sources, via the Python API and the CLI."""

import json
import logging
import os
import time
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException, StreamingQueryException

from millrace import (
    AVAILABLE_NOW,
    AppendTable,
    ConnectorSink,
    JsonFields,
    KeyColumnError,
    KeyedTable,
    RunRecorder,
    SchemaError,
    SettingsError,
    enrich,
    read_table,
    start_append,
    start_enrichment,
    start_ingestion,
    start_replication,
)
from millrace.cli import available_plans, main
from millrace.plans import reporting
from millrace.session import JSON_SETTINGS
from millrace.sinks.formats import create_append_sink
from millrace.streaming.drills import CrashAfterWrite
from millrace.streaming.runner import stopping
from tests.support import make_batch_id, collect_dicts, collect_tuples

ID_VALUE_SCHEMA = "id string, value int"


@pytest.fixture
def land(path):
    """Return a function that writes records or raw lines to a new file in the 'input' directory."""
    input_dir = Path(path("input"))
    input_dir.mkdir()

    def write(*lines: dict | str) -> None:
        text = "\n".join(
            line if isinstance(line, str) else json.dumps(line) for line in lines
        )
        (input_dir / f"{len(list(input_dir.iterdir()))}.json").write_text(text)

    return write


@pytest.fixture
def dimension(frame, path) -> str:
    frame("id string, segment string", ("a", "retail"), ("7", "public")).write.parquet(
        path("dim")
    )
    return path("dim")


@pytest.fixture
def run_enrichment(spark, path, dimension):
    """Return a function that enriches all available input files and returns the output table."""

    def run(output=path("output"), **settings):
        locations = path("input"), dimension, output, path("checkpoint")
        start_enrichment(
            spark, *locations, trigger=AVAILABLE_NOW, **settings
        ).awaitTermination()
        return read_table(spark, path("output"))

    return run


def test_enrichment_infers_and_evolves_schema_across_restarts(run_enrichment, land):
    land({"id": "a", "value": 1}, {"id": 7, "value": 2})
    run_enrichment()
    land({"id": "b", "channel": "web"})
    run_enrichment()
    assert collect_tuples(
        run_enrichment(), "id", "value", "channel", "dim_segment"
    ) == [
        ("7", 2, None, "public"),
        ("a", 1, None, "retail"),
        ("b", None, "web", None),
    ]


def test_enrichment_supports_wide_schemas_and_unusual_field_names(run_enrichment, land):
    land({f"extra{i}": "x" for i in range(600)})
    run_enrichment()
    unusual_fields = dict.fromkeys(
        ["channel", "unit price", "2nd", "a.`b", "long" * 40], 1.5
    )
    land({"id": "a", **unusual_fields})
    (row,) = collect_dicts(run_enrichment().filter("id = 'a'"))
    assert (
        unusual_fields.items() <= row.items()
        and row["extra599"] is row["_rescued"] is None
    )


def test_type_mismatches_are_rescued_and_counted(run_enrichment, land, caplog):
    land({"price": 5})
    run_enrichment()
    land({"price": 5.5}, {"price": 6.5})
    assert collect_tuples(run_enrichment(), "price", "_rescued")[0] == (
        None,
        '{"price":5.5}',
    )
    assert "rescued 2 values that do not fit price:bigint" in caplog.text


def test_job_allows_duplicate_json_keys_without_changing_session_config(
    spark, run_enrichment, land
):
    ((config_key, value),) = JSON_SETTINGS.items()
    spark.conf.unset(config_key)
    try:
        land('{"id": "b", "id": "a"}')
        assert (
            collect_tuples(run_enrichment(), "id") == [("a",)]
            and spark.conf.get(config_key, None) is None
        )
    finally:
        spark.conf.set(config_key, value)


def test_cli_applies_output_format_and_options(spark, path, land, dimension):
    command = (
        f"enrich --input-path {path('input')} --dimension {dimension} --output {path('output')} "
        f"--checkpoint-path {path('ck')} --output-format json --output-option compression=gzip "
        f"--source-option maxFilesPerTrigger=1 --trigger available_now --max-memory-pct 0 "
        f"--memory-log-path {path('memory')}"
    )
    land({"id": "a"})
    land({"id": "b"})
    assert main(command.split()) == main(command.split()) == 0
    enriched_rows = collect_tuples(spark.read.json(path("output")), "id", "dim_segment")
    assert enriched_rows == [("a", "retail"), ("b", None)] and any(
        Path(path("output")).rglob("*.gz")
    )
    _, (_, second_mode) = collect_tuples(
        read_table(spark, path("memory")), "batch_clock", "cache_mode"
    )
    assert second_mode == "uncached"


def test_external_formats_must_be_installed_and_receive_batch_id(
    spark, path, frame, run_enrichment, land, caplog
):
    with pytest.raises(Exception, match="DATA_SOURCE_NOT_FOUND"):
        run_enrichment(output_format="unheard-of")
    assert "Could not start the enrichment" in caplog.text
    sink = create_append_sink(spark, path("t"), "noop")
    assert sink.write(frame(ID_VALUE_SCHEMA, ("a", 1)), make_batch_id(3)) == 1
    assert sink.batch_options(make_batch_id(3)) == {"txnAppId": "test", "txnVersion": 3}


def test_fixed_schema_rescues_new_fields_and_rejects_new_columns(run_enrichment, land):
    settings = {"hold": None, "fields": JsonFields(infer="first_batch")}
    land({"id": "a", "value": 1})
    initial_columns = run_enrichment(**settings).columns
    land({"id": "a", "channel": "web"})
    enriched_df = run_enrichment(**settings)
    assert enriched_df.columns == initial_columns
    assert collect_tuples(enriched_df, "value", "_rescued") == [
        (None, '{"channel":"web"}'),
        (1, None),
    ]
    with pytest.raises(SchemaError, match="channel is new"):
        run_enrichment(fields=JsonFields("channel string", infer="never"))


def test_failed_batch_is_logged_raised_and_replayed(
    spark, path, run_enrichment, land, caplog
):
    recorder = RunRecorder(spark, path("metrics"), "orders", "cached")
    settings = {"quarantine_path": path("bad"), "recorder": recorder}
    # The second line is synthetic and deliberately truncated.
    land({"id": "a"}, '{"id": "b')
    with pytest.raises(StreamingQueryException, match="PlannedCrash"):
        run_enrichment(
            CrashAfterWrite(AppendTable(spark, path("output")), 0), **settings
        )
    assert "Could not process batch 0" in caplog.text
    assert not Path(path("checkpoint/commits/0")).exists()

    assert collect_tuples(run_enrichment(**settings), "id") == [("a",)]
    assert collect_tuples(read_table(spark, path("bad")), "reason") == [("malformed",)]
    failures_df = reporting.failure_recovery(spark, path("metrics"))
    assert collect_tuples(failures_df, "batch_no", "failures", "recovered") == [
        (0, 1, True)
    ]


def test_missing_input_path_error_is_logged_and_raised(run_enrichment, path, caplog):
    with pytest.raises(AnalysisException, match=path("input")):
        run_enrichment()
    assert "Could not start the enrichment" in caplog.text
    assert not Path(path("output")).exists()


@pytest.mark.parametrize(
    ("start", "missing"),
    [
        (start_ingestion, "input_path, output, checkpoint_path"),
        (start_enrichment, "input_path, dimension, output, checkpoint_path"),
        (start_replication, "source_path, collection, checkpoint_path"),
    ],
)
def test_error_lists_all_missing_settings(spark, start, missing):
    with pytest.raises(SettingsError, match=f"{missing}$"):
        start(spark, " ")


def test_replication_copies_existing_and_appended_rows(spark, path, frame, caplog):
    source = AppendTable(spark, path("source"))
    source.write(frame(ID_VALUE_SCHEMA, ("a", 1), ("b", 1)))
    caplog.set_level(logging.INFO, "millrace")
    recorder = RunRecorder(spark, path("metrics"), "copy", "uncached")
    query = start_replication(
        spark,
        source.path,
        path("copy"),
        path("ck"),
        recorder=recorder,
        trigger="0.1 seconds",
    )
    with stopping(query):
        query.processAllAvailable()
        source.write(frame(ID_VALUE_SCHEMA, ("b", 2), ("c", 2)))
        query.processAllAvailable()
    a, b, c = collect_tuples(KeyedTable(spark, path("copy")).read())
    assert [a[:2], b[:2], c[:2]] == [("a", 1), ("b", 2), ("c", 2)]
    assert a[2] < b[2] == c[2]
    assert "Batch 1 wrote 2 rows" in caplog.text
    assert collect_tuples(recorder.batches.read(), "batch_no", "input_rows") == [
        (0, 2),
        (1, 2),
    ]


@pytest.mark.parametrize(("arrives_in_order", "winner"), [(False, 2), (True, 1)])
def test_replication_resolves_versions_across_batches(
    spark, path, frame, arrives_in_order, winner
):
    source = AppendTable(spark, path("source"))
    for value in (2, 1):
        source.write(frame(ID_VALUE_SCHEMA, ("a", value)))
    start_replication(
        spark,
        source.path,
        path("copy"),
        path("ck"),
        order_by=["value"],
        arrives_in_order=arrives_in_order,
        trigger=AVAILABLE_NOW,
        source_options={"maxFilesPerTrigger": "1"},
    ).awaitTermination()
    assert collect_tuples(KeyedTable(spark, path("copy")).read(), "value") == [
        (winner,)
    ]


@pytest.mark.parametrize("format", ["parquet", "json"])
@pytest.mark.parametrize("files_per_batch", [1, 9])
def test_replication_keeps_last_appended_row_without_order_by(
    spark, path, frame, format, files_per_batch
):
    for rows in ([("k", 9)], [("k", 99), ("k", 10)]):
        frame(ID_VALUE_SCHEMA, *rows).coalesce(1).write.save(
            path("source"), format, mode="append"
        )
    start_replication(
        spark,
        path("source"),
        path("copy"),
        path("ck"),
        trigger=AVAILABLE_NOW,
        source_format=format,
        source_options={"maxFilesPerTrigger": files_per_batch},
    ).awaitTermination()
    assert collect_tuples(
        KeyedTable(spark, path("copy")).read().drop("processed_timestamp")
    ) == [("k", 10)]


def test_connector_does_not_receive_stale_versions_from_later_batches(
    spark, path, frame
):
    source = AppendTable(spark, path("source"))
    connector = ConnectorSink("orc", {"path": path("t")})
    for rows in ([("a", 2)], [("a", 1), ("b", 1)]):
        source.write(frame(ID_VALUE_SCHEMA, *rows))
        settings = {"order_by": ["value"], "trigger": AVAILABLE_NOW}
        start_replication(
            spark, source.path, connector, path("ck"), **settings
        ).awaitTermination()
    assert collect_tuples(spark.read.orc(path("t")).drop("processed_timestamp")) == [
        ("a", 2),
        ("b", 1),
    ]


def test_replicating_table_format_requires_order_by(spark, path):
    with pytest.raises(SettingsError, match="order_by"):
        start_replication(
            spark, path("source"), path("copy"), path("ck"), source_format="rate"
        )


def test_json_and_parquet_sources_read_backdated_files_exactly_once(spark, path, land):
    Path(path("table")).mkdir()
    for file_id, age_days in enumerate([0, 30, 0]):
        land({"id": file_id})
        pq.write_table(
            pa.table({"id": [file_id]}), path(f"table/a [{file_id}].parquet")
        )
        for file in (f"input/{file_id}.json", f"table/a [{file_id}].parquet"):
            os.utime(path(file), (time.time() - age_days * 86400,) * 2)
        ingestion_paths = path("input"), path("landed"), path("ck1")
        start_ingestion(
            spark, *ingestion_paths, trigger=AVAILABLE_NOW
        ).awaitTermination()
        replication_paths = path("table"), path("copy"), path("ck2")
        start_replication(
            spark, *replication_paths, trigger=AVAILABLE_NOW
        ).awaitTermination()
    assert collect_tuples(read_table(spark, path("landed")), "id") == [(0,), (1,), (2,)]
    assert collect_tuples(KeyedTable(spark, path("copy")).read(), "id") == [
        (0,),
        (1,),
        (2,),
    ]


@pytest.mark.parametrize(
    ("settings", "millis"), [({}, 60_000), ({"trigger": "7 seconds"}, 7000)]
)
def test_trigger_interval_is_passed_to_spark(spark, path, frame, settings, millis):
    AppendTable(spark, path("source")).prepare(frame(ID_VALUE_SCHEMA))
    query = start_replication(
        spark, path("source"), path("copy"), path("ck"), **settings
    )
    with stopping(query):
        assert query._jsq.streamingQuery().trigger().intervalMs() == millis


@pytest.mark.parametrize("plain_folder", [False, True])
def test_replication_fails_on_new_columns_and_recovers_on_restart(
    spark, path, frame, plain_folder
):
    def append(df) -> None:
        if plain_folder:
            df.coalesce(1).write.parquet(path("source"), mode="append")
        else:
            AppendTable(spark, path("source"), merge_schema=True).write(df)

    append(frame(ID_VALUE_SCHEMA, ("a", 1)))
    locations = path("source"), path("copy"), path("ck")
    with stopping(start_replication(spark, *locations, trigger=None)) as query:
        query.processAllAvailable()
        append(frame("id string, note string", ("b", "new")))
        with pytest.raises(StreamingQueryException, match="has gained note"):
            query.processAllAvailable()
    start_replication(spark, *locations, trigger=AVAILABLE_NOW).awaitTermination()
    replica_df = KeyedTable(spark, path("copy")).read()
    assert collect_tuples(replica_df, "id", "note") == [("a", None), ("b", "new")]


def test_connector_receives_deduplicated_rows_with_same_timestamp_on_replay(
    spark, path, frame
):
    frame(ID_VALUE_SCHEMA, ("a", 1), ("a", 2), (None, 3)).write.orc(path("source"))
    connector = ConnectorSink("json", {"path": path("store")})

    def run(sink) -> None:
        settings = {
            "order_by": ["value"],
            "source_format": "orc",
            "trigger": AVAILABLE_NOW,
        }
        start_replication(
            spark, path("source"), sink, path("ck"), **settings
        ).awaitTermination()

    with pytest.raises(StreamingQueryException):
        run(CrashAfterWrite(connector, 0))
    run(connector)
    first, replayed = collect_tuples(
        spark.read.json(path("store")), "id", "value", "processed_timestamp"
    )
    assert first == replayed and first[:2] == ("a", 2)


def test_replication_does_not_start_without_key_column(spark, path, frame):
    frame("Id string", ("a",)).write.parquet(path("source"))
    with pytest.raises(KeyColumnError):
        start_replication(spark, path("source"), path("copy"), path("ck"))
    assert not Path(path("copy")).exists() and not spark.streams.active


def test_stream_static_join_resumes_from_checkpoint(spark, path, frame, dimension):
    source = AppendTable(spark, path("source"))
    for record in [("a", 1), ("b", 2)]:
        source.write(frame(ID_VALUE_SCHEMA, record))
        joined_df = enrich(source.stream(), read_table(spark, dimension))
        start_append(
            joined_df, path("output"), path("ck"), trigger=AVAILABLE_NOW
        ).awaitTermination()
    enriched_df = read_table(spark, path("output"))
    assert collect_tuples(enriched_df, "value", "segment") == [(1, "retail"), (2, None)]


def test_reports_use_recorded_run_metrics(spark, path, land, dimension):
    land({"id": "a"}, {"id": "b"})
    for cache_ttl in ("3600", "never"):
        command = (
            f"enrich --input-path {path('input')} --dimension {dimension} --hold {cache_ttl} "
            f"--output {path(cache_ttl)} --checkpoint-path {path(cache_ttl)}-checkpoint --infer never "
            f"--metrics-path {path('metrics')} --trigger available_now"
        )
        assert main(command.split()) == 0
    batch_log_df = read_table(spark, path("metrics/batch_log.parquet"))
    has_metrics = "input_rows = 2 AND bytes_read > 0 AND memory_pct >= 0 AND table_version IS NOT NULL"
    assert batch_log_df.filter(has_metrics).count() == 2

    main(
        [
            "plan",
            "run_comparison",
            "--data-dir",
            path("metrics"),
            "--output",
            path("report"),
        ]
    )
    assert (
        read_table(spark, path("report")).filter("uncached > 0 AND cached > 0").count()
        == 5
    )


def test_chained_cli_commands_read_settings_from_environment(
    spark, path, land, monkeypatch
):
    land({"id": "a", "n": 2}, {"id": "a", "n": 1})
    locations = {
        "INPUT_PATH": "input",
        "OUTPUT": "t",
        "SOURCE_PATH": "t",
        "COLLECTION": "copy",
    }
    for name, location in locations.items():
        monkeypatch.setenv(f"MILLRACE_{name}", path(location))
    replicate_command = [
        "replicate",
        "--order-by",
        "n",
        "--metrics-path",
        path("metrics"),
    ]
    for command in (["ingest"], replicate_command):
        main(
            [
                *command,
                "--checkpoint-path",
                path(command[0]),
                "--trigger",
                "available_now",
            ]
        )
    assert collect_tuples(KeyedTable(spark, path("copy")).read(), "id", "n") == [
        ("a", 2)
    ]
    progress_df = read_table(spark, path("metrics/progress.parquet"))
    assert collect_tuples(progress_df, "input_rows", "written_ids", "pending_rows") == [
        (2, 1, 0)
    ]


def test_cli_reports_missing_settings_and_secrets(capsys, monkeypatch):
    monkeypatch.setenv("STORE_KEY", "")
    assert (
        main("replicate --source-path s --connector c --secret key=STORE_KEY".split())
        == 2
    )
    assert "checkpoint_path, STORE_KEY" in capsys.readouterr().err


def test_cli_lists_all_plans_with_descriptions(capsys):
    assert main(["plans"]) == 0
    descriptions = dict(
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    )
    assert (
        descriptions.keys() == available_plans().keys()
        and "replicate_table" in descriptions
    )
