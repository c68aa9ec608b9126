"""Tests for bulk table writes and document export."""

import json
import logging
from collections import Counter
from decimal import Decimal
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException
from pyspark.sql.functions import expr

from millrace import ConnectorSink, DocumentFolder, SettingsError, read_table
from millrace.plans import tables, tables_sql
from millrace.sinks.bulk import compact_table, create_table, write_by_key
from tests.support import (
    assert_same_rows,
    parse_utc,
    feed_batches,
    run_sql,
    collect_tuples,
)


def file_row_counts(table_dir: str) -> list[int]:
    return [
        pq.read_metadata(file).num_rows for file in Path(table_dir).rglob("*.parquet")
    ]


def test_create_table_does_not_overwrite_existing_table(spark, path):
    create_table(spark.range(3), path("t"), "orc")
    with pytest.raises(AnalysisException, match="already exists"):
        create_table(spark.range(5), path("t"), "orc")
    assert read_table(spark, path("t"), "orc").count() == 3


@pytest.mark.parametrize("data", ["small_dir", "odd_dir"])
@pytest.mark.parametrize("plan", [tables.key_partitioned_write, tables.document_export])
@pytest.mark.usefixtures("far_time_zone")
def test_keyed_rows_round_trip_unchanged(spark, request, data, plan):
    data_dir = request.getfixturevalue(data)
    written_df = plan(spark, data_dir).drop("bucket", "doc")
    source_table = run_sql(data_dir, tables_sql.KEYED_SOURCE_ROWS)
    assert_same_rows(written_df, source_table.select(written_df.columns))


def test_buckets_are_balanced_and_depend_only_on_id(spark, large_dir, path, frame):
    written_df = tables.key_partitioned_write(spark, large_dir)
    assignments = collect_tuples(written_df.select("id", "bucket").distinct())
    ids_per_bucket = Counter(bucket for _, bucket in assignments)
    assert len(dict(assignments)) == len(assignments)
    assert set(ids_per_bucket) == set(range(64))
    assert max(ids_per_bucket.values()) < 2 * len(assignments) / 64

    write_by_key(
        frame("id string", *((key,) for key, _ in assignments[:5])), path("few")
    )
    assert collect_tuples(spark.read.parquet(path("few"))) == assignments[:5]


@pytest.mark.usefixtures("as_if_large")
def test_hot_key_bucket_is_written_by_multiple_tasks(spark, path):
    df = spark.range(24_000, numPartitions=8).selectExpr("if(id % 3 = 0, -1, id) AS id")
    assert write_by_key(df, path("t"), buckets=16) == 24_000
    assert (
        max(file_row_counts(path("t"))) < 4_500
        and len(file_row_counts(path("t"))) < 16 + 64
    )


def test_compaction_respects_target_file_size_and_preserves_rows(spark, path):
    df = spark.range(4000, numPartitions=20).withColumn("day", expr("int(id % 10 = 0)"))
    df.drop("day").write.parquet(path("small"))
    by_day = {"partition_by": {"day": expr("int(id % 10 = 0)")}}
    assert_same_rows(compact_table(spark, path("small"), path("few"), **by_day), df)
    assert sorted(file_row_counts(path("few"))) == [400, 3600]

    file_options = {"sort_by": ["id"], "target_file_bytes": 4000}
    assert_same_rows(
        compact_table(spark, path("few"), path("again"), **by_day, **file_options), df
    )
    assert max(file_row_counts(path("again"))) < 1500


@pytest.mark.usefixtures("far_time_zone")
def test_document_has_string_id_exact_decimals_and_utc_timestamps(
    spark, path, frame, caplog
):
    df = frame(
        "id bigint, amount decimal(12,2), ts timestamp, tags array<string>",
        (
            7,
            Decimal("9999999999.99"),
            parse_utc("2025-03-04T00:00:00.000001"),
            ["a\nb", None],
        ),
    )
    sink = DocumentFolder(spark, path("export"), "shop", "orders")
    with caplog.at_level(logging.INFO, "millrace"):
        feed_batches(sink, df, times=2)
    ((text,),) = collect_tuples(
        spark.read.text(path("export/shop/orders"), recursiveFileLookup=True)
    )
    assert json.loads(text, parse_float=Decimal) == {
        "id": "7",
        "amount": Decimal("9999999999.99"),
        "ts": "2025-03-04T00:00:00.000001Z",
        "tags": ["a\nb", None],
    }
    assert caplog.text.count("Wrote 1 documents") == 1


def test_connector_sink_supports_per_batch_options(spark, path):
    sink = ConnectorSink(
        "json", {}, lambda batch_id: {"path": path(f"out/n={batch_id.number}")}
    )
    feed_batches(sink, spark.range(1), spark.range(2))
    assert collect_tuples(spark.read.json(path("out")), "n", "id") == [
        (0, 0),
        (1, 0),
        (1, 1),
    ]


def test_rejects_invalid_names_and_empty_connector_options(spark, path):
    with pytest.raises(SettingsError, match="cannot be the name"):
        DocumentFolder(spark, path("export"), "..", "orders")
    with pytest.raises(SettingsError, match="endpoint, database"):
        ConnectorSink(
            "store", {"endpoint": "", "database": None, "collection": "orders"}
        )
