"""Tests that streams avoid redundant work across restarts and dimension reloads."""

from itertools import count
from unittest.mock import Mock

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, raise_error, when

from millrace import (
    AppendTable,
    DimensionCache,
    Enricher,
    Expiring,
    JsonFields,
    Pinned,
    StoredDimension,
    execution,
    start_enrichment,
)
from millrace.session import scoped_settings
from millrace.sources.json_files import StreamSchema
from millrace.streaming.ingestion import JsonDecoder
from millrace.streaming.metrics import RunRecorder
from millrace.streaming.runner import AVAILABLE_NOW
from tests.support import (
    assert_same_rows,
    make_batch_id,
    largest_task_share,
    collect_tuples,
)

ID_VALUE_SCHEMA = "id string, value int"
JSON_FIELDS = JsonFields(declared=ID_VALUE_SCHEMA, strict=["value"], infer="never")

ENTITIES = [("a", 10), ("a", 10), (None, 30)]
VALID_LINES = [
    '{"id": "a", "value": 1}',
    '{"id": "a", "value": 1}',
    '{"id": null}',
    "",
    None,
]
EXPECTED_ENRICHED_ROWS = [(None, None, None), *[("a", 1, 10)] * 4]
# Synthetic invalid input: truncated JSON and a type mismatch.
INVALID_LINES = ['{"id": "a", "val', '{"id": "a", "value": "1"}']


@pytest.fixture
def lines(frame):
    return lambda raw_lines: frame("raw_line string", *zip(raw_lines))


@pytest.fixture
def attempt(spark, path, frame, lines):
    """Return a function that runs batch 0 of a new JSON enrichment job on the same tables."""

    def run(
        batch_df: DataFrame, quarantine_dir: str = "bad", **enricher_options
    ) -> tuple[list, list, bool]:
        cache = DimensionCache(
            StoredDimension(spark, [], lambda: frame(ID_VALUE_SCHEMA, *ENTITIES)),
            Pinned(),
        )
        output_table = AppendTable(spark, path("good"))
        quarantine_table = AppendTable(spark, path(quarantine_dir))
        schema = StreamSchema(spark, path("schema"), JSON_FIELDS)
        job = JsonDecoder(
            schema, Enricher(cache, output_table, **enricher_options), quarantine_table
        )
        job.prepare(lines([]))
        job.write(batch_df, make_batch_id(0))
        has_joined = cache.is_holding
        job.close()
        enriched_rows = collect_tuples(output_table.read(), "id", "value", "dim_value")
        return (
            enriched_rows,
            [line for (line,) in collect_tuples(quarantine_table.read(), "raw_line")],
            has_joined,
        )

    return run


def test_replay_of_committed_batch_does_not_read_input(attempt, lines):
    batch_df = lines(VALID_LINES + INVALID_LINES)
    unreadable_df = batch_df.select(
        raise_error("raw_line").cast("string").alias("raw_line")
    )
    assert attempt(batch_df) == (EXPECTED_ENRICHED_ROWS, INVALID_LINES, True)
    assert attempt(unreadable_df) == (EXPECTED_ENRICHED_ROWS, INVALID_LINES, False)


@pytest.mark.parametrize("bad_lines", [[], INVALID_LINES])
def test_replay_completes_quarantine_write_without_repeating_join(
    attempt, lines, bad_lines
):
    batch_df = lines(VALID_LINES + bad_lines)
    attempt(batch_df, quarantine_dir="elsewhere")
    assert attempt(batch_df) == (EXPECTED_ENRICHED_ROWS, bad_lines, False)


def test_replay_writes_valid_rows_if_only_quarantine_was_committed(attempt, lines):
    assert attempt(lines(INVALID_LINES)) == ([], INVALID_LINES, True)
    assert attempt(lines(VALID_LINES + INVALID_LINES)) == (
        EXPECTED_ENRICHED_ROWS,
        INVALID_LINES,
        True,
    )


def test_replay_is_recorded_in_batch_metrics(spark, path, attempt, lines):
    recorder = RunRecorder(spark, path("metrics"), "telemetry", "cached")
    for _ in range(2):
        attempt(lines(VALID_LINES + INVALID_LINES), recorder=recorder)
    assert (
        collect_tuples(recorder.batches.read(), "output_rows")
        == [(len(EXPECTED_ENRICHED_ROWS),)] * 2
    )


@pytest.mark.usefixtures("as_if_large")
def test_parsed_batch_is_cached_once(spark, path, frame, lines, monkeypatch):
    lines(VALID_LINES).write.text(path("landing"))
    frame(ID_VALUE_SCHEMA, *ENTITIES).write.parquet(path("entities"))
    persist_spy = Mock(wraps=execution.persist_uncompressed)
    monkeypatch.setattr(execution, "persist_uncompressed", persist_spy)
    paths = map(path, ["landing", "entities", "good", "checkpoint"])
    start_enrichment(
        spark, *paths, fields=JSON_FIELDS, trigger=AVAILABLE_NOW
    ).awaitTermination()
    assert (
        collect_tuples(
            AppendTable(spark, path("good")).read(), "id", "value", "dim_value"
        )
        == EXPECTED_ENRICHED_ROWS
    )
    assert persist_spy.call_count == 1


@pytest.fixture
def samples(spark, monkeypatch) -> list[DataFrame]:
    """Record every DataFrame on which sample() is called."""
    df_class, sampled_dfs = type(spark.range(0)), []
    original_sample = df_class.sample

    def sample_spy(df: DataFrame, *args, **kwargs) -> DataFrame:
        sampled_dfs.append(df)
        return original_sample(df, *args, **kwargs)

    monkeypatch.setattr(df_class, "sample", sample_spy)
    return sampled_dfs


@pytest.fixture
def numbers(spark, path, as_if_large) -> StoredDimension:
    spark.range(3000).write.parquet(path("numbers"))
    return StoredDimension.table(spark, path("numbers"), immutable_files=True)


def create_skewed_df(spark, hot_key: int | None) -> DataFrame:
    """Create sequentially numbered records, one third of which share the hot key."""
    join_key = when(col("n") % 3 == 0, hot_key).otherwise(col("n"))
    return spark.range(3000, numPartitions=8).toDF("n").withColumn("id", join_key)


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize(("policy", "sampled_batches"), [(None, 1), (Expiring(0), 3)])
def test_known_hot_keys_are_not_resampled(
    spark, path, frame, samples, policy, sampled_batches
):
    frame(ID_VALUE_SCHEMA, *ENTITIES).write.parquet(path("entities"))
    dimension = StoredDimension.table(spark, path("entities"), immutable_files=True)
    table = AppendTable(spark, path("good"))
    job = Enricher(DimensionCache(dimension, policy, clock=count().__next__), table)
    for batch_number, rows in enumerate([[("a", 1)], [], [("a", 1), (None, None)]]):
        job.write(frame(ID_VALUE_SCHEMA, *rows), make_batch_id(batch_number))
    job.close()
    assert (
        collect_tuples(table.read(), "id", "value", "dim_value")
        == EXPECTED_ENRICHED_ROWS
    )
    assert len(samples) == 1 + sampled_batches


def test_dimension_is_resampled_after_files_are_appended(spark, path, numbers):
    cache = DimensionCache(numbers, Expiring(0), clock=count().__next__)
    assert not cache.snapshot().hot_keys
    create_skewed_df(spark, 1).select("id").write.mode("append").parquet(
        path("numbers")
    )
    assert [len(cache.snapshot().hot_keys) for _ in range(2)] == [1, 1]
    cache.release()


@pytest.mark.parametrize("hot_key", [1, None])
def test_unsampled_batch_distributes_hot_key_across_partitions(spark, numbers, hot_key):
    cache = DimensionCache(numbers, None)
    skewed_df = create_skewed_df(spark, hot_key)
    with scoped_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        _, enriched_df = (
            cache.snapshot().enrich(skewed_df, {"id": "id"}) for _ in range(2)
        )
        baseline_df = skewed_df.join(
            numbers.load().toDF("dim_id"), expr("id = dim_id"), "left"
        )
        assert_same_rows(enriched_df, baseline_df)
        assert (
            largest_task_share(enriched_df)
            < 0.2
            < 0.33
            < largest_task_share(baseline_df)
        )


def test_aqe_splits_new_hot_key_between_samples_when_uncached(spark, path, numbers):
    cache = DimensionCache(numbers, None)
    table = AppendTable(spark, path("good"))
    cache.snapshot().enrich(create_skewed_df(spark, 1), {"id": "id"})
    aqe_settings = {
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "2k",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": 1.5,
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "2k",
    }
    with scoped_settings(spark, aqe_settings):
        rows_written = Enricher(cache, table).write(
            create_skewed_df(spark, 2), make_batch_id(1)
        )
    rows_per_task_df = table.read().groupBy("_metadata.file_path").count()
    assert (
        max(row_count for _, row_count in rows_per_task_df.collect())
        < 0.2 * rows_written
    )
