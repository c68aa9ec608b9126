"""Tests for the enrichment join: results, input validation, and skew handling."""

import pytest
from pyspark.sql.functions import col, expr, when

from millrace import KeyColumnError, SchemaError, enrich
from millrace.functions.keys import normalized_key
from millrace.operators.arranged import ArrangedDimension
from millrace.operators.chains import enrich_with_root
from millrace.operators.skew import hot_keys
from millrace.operators.versions import enrich_as_of
from millrace.plans.dataset import load_tables
from millrace.session import scoped_settings
from tests.support import (
    assert_same_rows,
    parse_utc,
    largest_task_share,
    physical_plan,
    collect_tuples,
)

ID_VALUE_SCHEMA = "id string, value int"


def test_enrich_preserves_all_records_and_their_values(frame):
    records_df = frame(ID_VALUE_SCHEMA, ("1", 100), ("2", 200), ("3", 300))
    dim_df = frame(ID_VALUE_SCHEMA, ("1", 1000), ("2", 2000), ("4", 4000))
    joined_df = enrich(records_df, dim_df)
    assert joined_df.columns == ["id", "value", "dim_id", "dim_value"]
    assert collect_tuples(joined_df) == [
        ("1", 100, "1", 1000),
        ("2", 200, "2", 2000),
        ("3", 300, None, None),
    ]


def test_null_keys_never_match_and_duplicate_keys_fan_out(frame):
    records_df = frame(ID_VALUE_SCHEMA, (None, 1), ("", 2), ("a", 3), ("A", 4))
    dim_df = frame(ID_VALUE_SCHEMA, (None, 10), ("", 20), ("a", 30), ("a", 30))
    matches = collect_tuples(enrich(records_df, dim_df), "value", "dim_value")
    assert matches == [(1, None), (2, 20), (3, 30), (3, 30), (4, None)]


def test_empty_dimension_leaves_all_records_unmatched(frame):
    assert collect_tuples(
        enrich(frame(ID_VALUE_SCHEMA, ("a", 1)), frame(ID_VALUE_SCHEMA))
    ) == [("a", 1, None, None)]


def test_composite_join_keys_support_different_names_and_special_characters(frame):
    records_df = frame("`site.id` int, kind string", (1, "x"), (1, None))
    dim_df = frame(
        "site int, `the kind` string, unit string", (1, "x", "V"), (1, None, "A")
    )
    joined_df = enrich(records_df, dim_df, {"site.id": "site", "kind": "the kind"})
    assert collect_tuples(joined_df, "kind", "unit") == [(None, None), ("x", "V")]


@pytest.mark.parametrize(
    ("records", "dimension", "error", "message"),
    [
        (
            "ID string",
            ID_VALUE_SCHEMA,
            KeyColumnError,
            "record side has no key column id",
        ),
        (
            ID_VALUE_SCHEMA,
            "key string",
            KeyColumnError,
            "dimension has no key column id",
        ),
        (
            ID_VALUE_SCHEMA,
            "id bigint",
            KeyColumnError,
            "string, but the dimension's id is bigint",
        ),
        (
            f"{ID_VALUE_SCHEMA}, DIM_value int",
            ID_VALUE_SCHEMA,
            SchemaError,
            "dim_value",
        ),
    ],
)
def test_rejects_invalid_join_keys_and_column_collisions(
    frame, records, dimension, error, message
):
    with pytest.raises(error, match=message):
        enrich(frame(records), frame(dimension))


def make_skewed_frame(spark, num_rows: int, hot_key: int | None, index_col: str):
    """Create a DataFrame of numbered rows where a third share the hot key and the rest use their index."""
    key = when(col(index_col) % 3 == 0, hot_key).otherwise(col(index_col))
    return spark.range(num_rows, numPartitions=8).toDF(index_col).withColumn("id", key)


@pytest.fixture
def fixed_tasks(spark, as_if_large):
    with scoped_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        yield


@pytest.mark.usefixtures("fixed_tasks")
@pytest.mark.parametrize("layout", ["plain", "arranged", "arranged for the hot key"])
@pytest.mark.parametrize("hot_key", [1, None])
def test_hot_record_key_is_distributed_across_partitions(spark, hot_key, layout):
    records_df = make_skewed_frame(spark, 9000, hot_key, "n")
    dim_df = spark.range(9000)
    if layout == "plain":
        joined_df = enrich(records_df, dim_df)
    else:
        known_hot_keys = [] if layout == "arranged" else hot_keys(records_df, ["id"])
        arranged_dim = ArrangedDimension.of(dim_df, ["id"], known_hot_keys)
        assert_same_rows(arranged_dim.rows, dim_df)
        joined_df = arranged_dim.enrich(records_df, {"id": "id"})
    baseline_df = records_df.join(dim_df.toDF("dim_id"), expr("id = dim_id"), "left")
    assert_same_rows(joined_df, baseline_df)
    assert largest_task_share(joined_df) < 0.2 < 0.33 < largest_task_share(baseline_df)


@pytest.mark.usefixtures("fixed_tasks")
def test_new_hot_key_is_distributed_after_next_sample(spark):
    arranged_dim = ArrangedDimension.of(spark.range(9000), ["id"])
    arranged_dim.newly_hot.every = 2
    batches = [spark.range(9000), *[make_skewed_frame(spark, 9000, 1, "n")] * 3]
    joined_dfs = [arranged_dim.enrich(batch_df, {"id": "id"}) for batch_df in batches]
    assert [largest_task_share(df) < 1 / 3 for df in joined_dfs] == [
        True,
        False,
        True,
        True,
    ]
    assert_same_rows(joined_dfs[1], joined_dfs[2])


@pytest.mark.usefixtures("fixed_tasks")
def test_hot_dimension_key_is_distributed_across_partitions(spark):
    records_df = spark.range(9000)
    dim_df = make_skewed_frame(spark, 9000, 1, "n")
    joined_df = enrich(records_df, dim_df)
    baseline_df = records_df.join(
        dim_df.toDF("n", "dim_id"), expr("id = dim_id"), "left"
    )
    assert_same_rows(joined_df, baseline_df)
    assert largest_task_share(joined_df) < 0.2 < 0.33 < largest_task_share(baseline_df)


def test_small_batch_output_does_not_inherit_dimension_partition_count(spark):
    with scoped_settings(spark, {"spark.sql.shuffle.partitions": 50}):
        arranged_dim = ArrangedDimension.of(spark.range(1_000_000), ["id"])
        joined_df = arranged_dim.enrich(spark.range(500), {"id": "id"})
        assert largest_task_share(joined_df) == 1


@pytest.mark.usefixtures("as_if_large")
def test_uniform_distribution_has_no_hot_keys(spark):
    assert hot_keys(spark.range(9000), ["id"]) == []


def test_small_batch_prefilters_dimension_with_broadcast_semi_join(spark, frame):
    records_df = frame("id bigint", (5,), (5,), (-1,), (None,))
    dim_df = spark.range(5_000_000).withColumn("square", col("id") * col("id"))
    joined_df = enrich(records_df, dim_df, dimension_hot=[])
    assert "LeftSemi, BuildRight" in physical_plan(joined_df)
    assert collect_tuples(joined_df, "id", "square") == [
        (None, None),
        (-1, None),
        (5, 25),
        (5, 25),
    ]


def test_dimension_is_broadcast_only_below_threshold(spark, small_dir):
    def get_join_plan() -> str:
        return physical_plan(
            enrich(*load_tables(spark, small_dir, "stream_records", "entities"))
        )

    assert "BroadcastHashJoin" in get_join_plan()
    with scoped_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": 1000}):
        assert "Broadcast" not in get_join_plan()


@pytest.mark.parametrize("threshold", ["10m", -1])
def test_unused_columns_are_pruned(spark, small_dir, threshold):
    with scoped_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": threshold}):
        joined_df = enrich(*load_tables(spark, small_dir, "stream_records", "entities"))
        plan = physical_plan(joined_df.select("record_id", "segment"))
    assert "ReadSchema: struct<record_id:bigint,id:string>" in plan
    assert "ReadSchema: struct<id:string,segment:string>" in plan


def test_key_normalization_handles_case_whitespace_and_unicode_form(frame):
    expected = {
        None: None,
        " \t\r\n": None,
        " AbC\n": "abc",
        "E\N{COMBINING ACUTE ACCENT}": "\N{LATIN SMALL LETTER E WITH ACUTE}",
        "ΟΣ": "ος",
        "\N{NO-BREAK SPACE}a b": "\N{NO-BREAK SPACE}a b",
    }
    ids_df = frame("id string", *zip(expected))
    assert (
        dict(collect_tuples(ids_df.select("id", normalized_key("id").alias("key"))))
        == expected
    )


def test_as_of_join_applies_change_from_its_commit_timestamp(frame):
    commit_ts = parse_utc("2025-01-01T10:00")
    before_commit_ts = parse_utc("2025-01-01T09:59:59.999999")
    delete_ts = parse_utc("2025-01-01T11:00")
    changes_df = frame(
        "change_id bigint, committed_at timestamp, id string, is_delete boolean, value int",
        (2, commit_ts, "a", False, None),
        (1, commit_ts, "a", False, 5),
        (0, delete_ts, "a", True, None),
    )
    records_df = frame(
        "id string, ts timestamp",
        *(("a", t) for t in (before_commit_ts, commit_ts, delete_ts)),
    )
    joined_df = enrich_as_of(
        records_df, frame(ID_VALUE_SCHEMA, ("a", 1), ("a", 2)), changes_df, col("ts")
    )
    assert collect_tuples(joined_df, "ts", "dim_id", "dim_value", "change_id") == [
        (before_commit_ts, "a", 1, None),
        (before_commit_ts, "a", 2, None),
        (commit_ts, "a", None, 2),
        (delete_ts, None, None, 0),
    ]


def test_enrich_with_root_resolves_deep_hierarchy_and_detects_cycle(frame):
    chain_edges = [(f"n{i}", f"n{i + 1}") for i in range(40)]
    cycle_edges = [("tail", "r0"), ("r0", "r1"), ("r1", "r2"), ("r2", "r0")]
    records_df = frame("id string", ("n0",), ("n39",), ("n40",), ("tail",), ("top",))
    dim_df = frame(
        "id string, parent_id string", *chain_edges, *cycle_edges, ("top", None)
    )
    assert collect_tuples(
        enrich_with_root(records_df, dim_df), "id", "outcome", "root_id", "hops"
    ) == [
        ("n0", "resolved", "n40", 40),
        ("n39", "resolved", "n40", 1),
        ("n40", "unmatched", None, None),
        ("tail", "cycle", None, None),
        ("top", "resolved", "top", 0),
    ]
