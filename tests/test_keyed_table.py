"""Tests for KeyedTable, which supports upserts and deletes by key."""

import random
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import assert_true, col, lit, when

from millrace import KeyColumnError, KeyedTable
from millrace.session import scoped_settings
from millrace.sinks.keyed_table import InsertOnlySink
from tests.support import (
    assert_same_rows,
    make_batch_id,
    feed_batches,
    largest_task_share,
    physical_plan,
    collect_tuples,
)

ID_VALUE_SCHEMA = "id string, value int"


def read_stored_ids(table: KeyedTable) -> list[str]:
    files = Path(table.path).rglob("*.parquet")
    return sorted(
        key for file in files for key in pq.ParquetFile(file).read()["id"].to_pylist()
    )


def test_insert_only_batches_are_read_without_join_and_can_be_upserted(
    spark, path, frame
):
    table = KeyedTable(spark, path("t"), buckets=1, max_layers=3)
    feed_batches(
        InsertOnlySink(table),
        *(frame(ID_VALUE_SCHEMA, (key, 1), (key, 1)) for key in "abcde")
    )
    assert "Join" not in physical_plan(KeyedTable(spark, path("t")).read())
    table.write(frame(ID_VALUE_SCHEMA, ("a", 2), ("e", 2)))
    assert collect_tuples(table.read()) == sorted(
        [("a", 2), ("e", 2), *((key, 1) for key in "bbccdd")]
    )


def test_insert_only_batch_replay_is_idempotent(spark, path, frame):
    table = KeyedTable(spark, path("t"), buckets=1)
    feed_batches(
        InsertOnlySink(table),
        frame(ID_VALUE_SCHEMA, ("a", 1)),
        frame(ID_VALUE_SCHEMA, ("b", 2)),
        times=2,
    )
    assert collect_tuples(table.read()) == [("a", 1), ("b", 2)]


def test_upserts_and_deletes_match_dict_semantics_across_compactions(
    spark, path, frame
):
    rng, expected = random.Random(1), {}
    table = KeyedTable(spark, path("t"), buckets=2, max_layers=2)
    for batch_size in (40, 3, 3, 3, 40, 40):
        keys = rng.sample([None, "", *map(str, range(45))], batch_size)
        changes = {key: rng.randint(-1, 3) for key in keys}
        table.write(
            frame(ID_VALUE_SCHEMA, *changes.items()), delete_if=col("value") < 0
        )
        expected = {
            key: value for key, value in (expected | changes).items() if value >= 0
        }
        actual = collect_tuples(table.read())
        assert dict(actual) == expected and len(actual) == len(expected)


def test_upsert_replaces_all_rows_and_columns_for_key(spark, path, frame):
    table = KeyedTable(spark, path("t"))
    table.overwrite(frame(ID_VALUE_SCHEMA, ("a", 1), ("a", 2), ("b", 3), ("b", 3)))
    table.write(frame("id string, note string", ("a", "new")))
    assert collect_tuples(table.read()) == [
        ("a", None, "new"),
        ("b", 3, None),
        ("b", 3, None),
    ]


@pytest.mark.usefixtures("as_if_large")
def test_skewed_key_read_is_balanced_across_tasks(spark, path):
    skewed_df = spark.range(9000, numPartitions=8).selectExpr(
        "if(id % 3 = 0, NULL, id) AS k", "id AS n"
    )
    table = KeyedTable(spark, path("t"), "k", buckets=1, repeated_keys=True)
    table.overwrite(skewed_df)
    table.write(skewed_df.filter("k IS NULL OR k < 100"))
    with scoped_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        assert_same_rows(table.read(), skewed_df)
        assert largest_task_share(table.read()) < 0.2


def test_upsert_does_not_rewrite_existing_rows(spark, path, frame):
    table = KeyedTable(spark, path("t"), buckets=1)
    table.overwrite(frame(ID_VALUE_SCHEMA, ("a", 1), ("b", 1)))
    table.write(frame(ID_VALUE_SCHEMA, ("a", 2)))
    assert read_stored_ids(table) == ["a", "a", "b"]


def test_failed_write_preserves_committed_rows(spark, path):
    table = KeyedTable(spark, path("t"))
    df = spark.range(8, numPartitions=8)
    table.write(df.withColumn("version", lit(1)), make_batch_id(0))
    failing_expr = when(assert_true(col("id") < 7).isNull(), 2)
    with pytest.raises(PySparkException):
        table.write(df.withColumn("version", failing_expr), make_batch_id(1))
    reopened_table = KeyedTable(spark, path("t"))
    assert reopened_table.has(make_batch_id(0)) and not reopened_table.has(
        make_batch_id(1)
    )
    assert collect_tuples(reopened_table.read()) == [(key, 1) for key in range(8)]


def test_key_lookup_uses_partition_pruning(spark, path, frame):
    table = KeyedTable(spark, path("t"))
    table.write(frame(ID_VALUE_SCHEMA, ("a", 1), ("b", 1), (None, 1)))
    table.write(frame(ID_VALUE_SCHEMA, ("a", 2)))
    assert collect_tuples(table.get("a")) == [("a", 2)]
    assert "PartitionFilters: [isnotnull(_bucket" in physical_plan(table.get("a"))
    keys_df = frame("id string", ("a",), ("a",), (None,), ("absent",))
    assert collect_tuples(table.lookup(keys_df)) == [(None, 1), ("a", 2)]


def test_compact_and_vacuum_remove_deleted_rows_from_storage(spark, path, frame):
    table = KeyedTable(spark, path("t"))
    table.write(frame(ID_VALUE_SCHEMA, ("a", 1), ("b", 1)))
    table.write(frame(ID_VALUE_SCHEMA, ("a", None)), delete_if=lit(True))
    table.compact()
    table.vacuum()
    assert read_stored_ids(table) == ["b"] and table.unused_folders() == []


def test_unused_files_from_previous_run_are_listed_but_not_vacuumed(spark, path, frame):
    KeyedTable(spark, path("t")).write(frame(ID_VALUE_SCHEMA, ("a", 1)))
    table = KeyedTable(spark, path("t"))
    table.overwrite(frame(ID_VALUE_SCHEMA, ("b", 1)))
    table.vacuum()
    assert collect_tuples(table.read()) == [("b", 1)]
    assert read_stored_ids(table) == ["a", "b"] and len(table.unused_folders()) == 1


def test_invalid_key_column_and_missing_table_raise_errors(spark, path, frame):
    table = KeyedTable(spark, path("t"))
    with pytest.raises(FileNotFoundError):
        table.read()
    with pytest.raises(KeyColumnError, match="no key column id"):
        table.write(frame("ID string"))
    table.prepare(frame(ID_VALUE_SCHEMA))
    with pytest.raises(KeyColumnError, match="is keyed by"):
        KeyedTable(spark, path("t"), "value").read()
