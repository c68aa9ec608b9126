"""Tests for the append-only table and the schema evolution rules it shares with the keyed table."""

from pathlib import Path

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.errors import PySparkException
from pyspark.sql.functions import assert_true, col
from pyspark.sql.types import IntegerType, LongType, StructField, StructType

from millrace import AppendTable, SchemaError
from millrace.schemas import accept_schema
from tests.support import make_batch_id, feed_batches, collect_tuples

ID_VALUE_SCHEMA = "id string, value int"

column_types = st.dictionaries(
    st.sampled_from("abcd"), st.sampled_from([IntegerType(), LongType()]), min_size=1
)


def test_replayed_batch_is_appended_once(spark, path, frame):
    feed_batches(
        AppendTable(spark, path("t")),
        frame(ID_VALUE_SCHEMA, ("a", 1)),
        frame(ID_VALUE_SCHEMA, ("a", 1)),
        times=2,
    )
    reopened_table = AppendTable(spark, path("t"))
    assert (
        reopened_table.write(frame(ID_VALUE_SCHEMA, ("changed", 2)), make_batch_id(1))
        == 1
    )
    assert collect_tuples(reopened_table.read()) == [("a", 1), ("a", 1)]


def test_failed_write_commits_nothing_and_can_be_retried(spark, path):
    table = AppendTable(spark, path("t"))
    df = spark.range(8, numPartitions=8)
    with pytest.raises(PySparkException):
        table.write(df.filter(assert_true(col("id") < 7).isNull()), make_batch_id(0))
    assert not table.has(make_batch_id(0)) and collect_tuples(table.read()) == []
    assert table.write(df, make_batch_id(0)) == table.read().count() == 8


def test_concurrent_table_creation_merges_both_writers_schemas(
    spark, path, frame, monkeypatch
):
    first, second = (AppendTable(spark, path("t"), merge_schema=True) for _ in range(2))

    def accept_after_concurrent_write(*args):
        monkeypatch.undo()
        first.write(frame("a int", (1,)))
        return accept_schema(*args)

    monkeypatch.setattr(
        "millrace.sinks.append_table.accept_schema", accept_after_concurrent_write
    )
    second.write(frame("b int", (2,)))
    assert collect_tuples(first.read()) == [(None, 2), (1, None)]


def test_empty_batch_creates_table_without_data_files(spark, path, frame):
    table = AppendTable(spark, path("t"))
    assert table.write(frame(ID_VALUE_SCHEMA)) == 0
    assert table.read().columns == ["id", "value"]
    assert not list(Path(table.path).rglob("*.parquet"))


def test_merge_schema_adds_columns_without_rewriting_existing_files(spark, path, frame):
    table = AppendTable(spark, path("t"), merge_schema=True)
    table.write(frame(ID_VALUE_SCHEMA, ("a", 1)))
    mtimes_before = {
        file: file.stat().st_mtime_ns for file in Path(table.path).rglob("*.parquet")
    }
    table.write(frame("status string, id string", ("new", "b")))
    assert collect_tuples(table.read()) == [("a", 1, None), ("b", None, "new")]
    assert mtimes_before == {file: file.stat().st_mtime_ns for file in mtimes_before}


@pytest.mark.parametrize(
    ("merge_schema", "offered", "complaint"),
    [
        (False, "id string, status string", "status is new; value is missing"),
        (False, "id string, value bigint", "value:int would become value:bigint"),
        (
            True,
            "id string, value array<int>",
            "value:int would become value:array<int>",
        ),
        (True, "id string, VALUE int", "value:int would become VALUE:int"),
    ],
)
def test_schema_error_names_mismatched_columns(
    spark, path, frame, merge_schema, offered, complaint
):
    table = AppendTable(spark, path("t"), merge_schema=merge_schema)
    table.prepare(frame(ID_VALUE_SCHEMA))
    with pytest.raises(SchemaError, match=complaint):
        table.write(frame(offered, ("b", None)))
    assert table.read().columns == ["id", "value"] and table.read().isEmpty()


@given(column_types, column_types, st.booleans())
def test_accept_schema_preserves_existing_columns_or_raises(
    existing, incoming, merge_schema
):
    def make_schema(types: dict) -> StructType:
        return StructType([StructField(*field) for field in types.items()])

    types_match = existing | incoming == incoming | existing
    if existing == incoming or (merge_schema and types_match):
        accepted = accept_schema(
            make_schema(existing), make_schema(incoming), "t", merge_schema
        )
        assert accepted == make_schema(existing | incoming)
    else:
        with pytest.raises(SchemaError):
            accept_schema(
                make_schema(existing), make_schema(incoming), "t", merge_schema
            )
