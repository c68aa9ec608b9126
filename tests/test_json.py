"""Tests for JSON Lines parsing: error classification, types, rescued fields and the persisted schema.

All input lines are synthetic, and many are deliberately corrupted.
"""

import json

import pytest
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from millrace import JsonFields, SchemaError, SettingsError
from millrace.execution import get_parallelism
from millrace.functions.time import parse_instant
from millrace.operators.json_lines import (
    decode_fields,
    explode_rescued,
    parse_lines,
    promote_rescued,
)
from millrace.session import scoped_settings
from millrace.sinks.append_table import AppendTable
from millrace.sinks.base import Transformed
from millrace.sources.json_files import StreamSchema, stream_lines
from millrace.streaming.runner import drain
from tests.support import (
    parse_utc,
    largest_task_share,
    physical_plan,
    collect_dicts,
    collect_tuples,
)


@pytest.fixture
def parse(frame):
    return lambda *lines: parse_lines(frame("raw_line string", *zip(lines)))


def decode(parsed_df, ddl: str, strict=()):
    return decode_fields(parsed_df, StructType.fromDDL(ddl), strict)


def test_small_files_are_read_and_parsed_in_few_balanced_tasks(spark, tmp_path, path):
    (input_dir := tmp_path / "inbox").mkdir()
    line_counts = [1000, *[1] * (10 * get_parallelism(spark))]
    for file_id, count in enumerate(line_counts):
        (input_dir / f"{file_id}.json").write_text(f'{{"n": {file_id}}}\n' * count)
    batch_stats = []

    def decode_batch(lines_df):
        decoded_df = decode(parse_lines(lines_df), "n int").select("n")
        if not lines_df.isEmpty():
            batch_stats.append(
                (physical_plan(decoded_df), largest_task_share(decoded_df))
            )
        return decoded_df

    table = AppendTable(spark, path("typed"))
    with scoped_settings(spark, {"spark.sql.files.maxPartitionBytes": "4m"}):
        drain(
            stream_lines(spark, str(input_dir)),
            Transformed(decode_batch, table),
            path("checkpoint"),
        )
    [(plan, max_task_share)] = batch_stats
    assert "Coalesce" in plan and max_task_share < 1.5 / get_parallelism(spark)
    assert len(table.read().inputFiles()) <= get_parallelism(spark)
    assert collect_tuples(table.read()) == [
        (n,) for n, count in enumerate(line_counts) for _ in range(count)
    ]


def test_each_line_reports_first_applicable_error(parse):
    expected_errors = {
        "{}": None,
        ' {"n": -2147483648}\r': None,
        '{"n": null, "N": "other field"}': None,
        '{"n": "x", "n": 1}': None,
        '{"n": 1, "n": "1"}': "bad_n",
        '{"n": 1.0, "ts": "soon"}': "bad_n",
        '{"n": 1e2}': "bad_n",
        '{"n": true}': "bad_n",
        '{"n": 2147483648}': "bad_n",
        '{"ts": 20250304}': "bad_ts",
        "17": "not_object",
        "null": "not_object",
        '[{"n": 1}]': "not_object",
        '{"n": 1} trailing': "malformed",
        '{"n": 1},{"n": 2}': "malformed",
        '{"n": 1}]': "malformed",
        '{"n": 1,}': "malformed",
        '{"n": 01}': "malformed",
        '{"n": NaN}': "malformed",
        '{"n": [1': "malformed",
    }
    decoded_df = decode(
        parse(*expected_errors, "", " \t "), "n int, ts timestamp", strict=["n", "ts"]
    )
    assert dict(collect_tuples(decoded_df, "raw_line", "_fault")) == expected_errors


@pytest.mark.usefixtures("far_time_zone")
def test_parse_instant_accepts_only_iso_8601_timestamps(frame):
    expected = {
        "2025-03-04T01:02:03Z": parse_utc("2025-03-04T01:02:03"),
        "2025-03-04T01:02:03": parse_utc("2025-03-04T01:02:03"),
        "2025-03-04T01:02:03.1234567-08:00": parse_utc("2025-03-04T09:02:03.123456"),
        "20250304T0102+0100": parse_utc("2025-03-04T00:02"),
        "2025-02-29T00:00:00Z": None,
        "2025-03-04T25:00:00Z": None,
        "2025-0304T01:0203": None,
        "2025-03-04T010203": None,
        "20250304T01:02:03": None,
        "2025": None,
        "12:30": None,
        "now": None,
    }
    parsed_df = frame("text string", *zip(expected)).withColumn(
        "at", parse_instant(col("text"))
    )
    assert dict(collect_tuples(parsed_df)) == expected


def test_unknown_fields_and_type_mismatches_are_rescued(parse):
    line = '{"id": 12, "score": "high", "geo": {"lat": 1}, "extra": [1, {"a": null}], "gone": null}'
    (row,) = collect_dicts(
        decode(parse(line), "id string, score double, geo struct<lat: double>")
    )
    assert (row["id"], row["score"], row["geo"]) == ("12", None, {"lat": 1.0})
    assert json.loads(row["_rescued"]) == {
        "score": "high",
        "extra": [1, {"a": None}],
        "gone": None,
    }


def test_promoting_rescued_fields_matches_declaring_them(parse):
    parsed_df = parse(
        '{"id": "a"}', '{"id": "b", "n": 1}', '{"id": "c", "n": "x", "more": true}'
    )
    stored_df = decode(parsed_df, "id string").drop("_fault")
    promoted_df = promote_rescued(stored_df, StructType.fromDDL("n int"))
    columns = "id", "n", "_rescued"
    assert collect_tuples(promoted_df, *columns) == collect_tuples(
        decode(parsed_df, "id string, n int"), *columns
    )
    with pytest.raises(SchemaError, match="ID"):
        promote_rescued(stored_df, StructType.fromDDL("ID int"))


@pytest.mark.parametrize("batches", [[[0, 1]], [[0], [1]], [[1], [0]]])
def test_infers_narrowest_compatible_type(spark, path, parse, batches):
    lines = (
        '{"whole": 1, "number": 1, "huge": 9223372036854775808, "mixed": 1, "unset": null}',
        '{"whole": null, "number": 1.0, "mixed": true, "object": {}, "list": []}',
    )
    for line_indices in batches:
        schema = StreamSchema(spark, path("schema"))
        schema.extend(parse(*(lines[i] for i in line_indices)))
    assert "unset" not in schema.current().names
    assert dict(collect_tuples(schema.observed(), "field", "field_type")) == {
        "whole": "bigint",
        "number": "double",
        "huge": "double",
        "mixed": "string",
        "unset": "string",
        "object": "struct",
        "list": "array",
    }


def test_schema_persists_across_restarts_and_only_adds_columns(spark, path, parse):
    fields = JsonFields("id string", hints="seen timestamp")
    StreamSchema(spark, path("schema"), fields).extend(parse('{"n": 1, "unset": null}'))
    restored_schema = StreamSchema(spark, path("schema"), fields)
    assert restored_schema.current().simpleString() == "struct<id:string,n:bigint>"
    evolved_schema = restored_schema.extend(
        parse('{"n": "text", "seen": "2025-03-04T00:00:00Z"}')
    )
    assert evolved_schema.simpleString() == "struct<id:string,n:bigint,seen:timestamp>"


def test_conflicting_and_reserved_field_names_are_skipped_and_logged(
    spark, path, parse, caplog
):
    line = '{"ID": 1, "Size": 1, "size": 2, "raw_line": 3, "dim_x": 4, "_y": 5, "${env:HOME}": 6}'
    schema = StreamSchema(spark, path("schema"), JsonFields("id string"))
    assert schema.extend(parse(line, '{"size": 3}'), reserved_prefix="dim_").names == [
        "id",
        "size",
    ]
    assert caplog.text.count("is taken or reserved") == 6


def test_exceeding_max_columns_fails_before_schema_is_persisted(spark, path, parse):
    schema = StreamSchema(spark, path("schema"), JsonFields(max_columns=1))
    with pytest.raises(SchemaError, match="needs 2 columns"):
        schema.extend(parse('{"rare": 1, "usual": 2}'))
    assert schema.current().names == []


def test_out_of_range_numbers_do_not_lose_precision(parse):
    digits = "1234567890" * 4
    line = f'{{"id": {digits}, "note": "\\" 1e999, {digits}", "x": -1e400, "y": [1.5, {digits}.5]}}'
    decoded_df = decode(parse(line), "id string, note string")
    assert collect_tuples(decoded_df, "id", "note") == [(digits, f'" 1e999, {digits}')]
    assert collect_tuples(
        explode_rescued(decoded_df), "field", "json_type", "raw_json"
    ) == [
        ("x", "number", "-1e400"),
        ("y", "array", f"[1.5,{digits}.5]"),
    ]


@pytest.mark.parametrize(
    "fields", [JsonFields(strict=["id"]), JsonFields(infer="sometimes")]
)
def test_invalid_settings_are_rejected(spark, path, fields):
    with pytest.raises(SettingsError):
        StreamSchema(spark, path("schema"), fields)
