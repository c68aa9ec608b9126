"""Tests for exact deduplication and its skew handling for heavy hitters."""

import pytest
from pyspark.sql.functions import lower

from millrace import SettingsError
from millrace.llm import plans, plans_sql
from millrace.llm.exact_dedup import (
    drop_exact_duplicates,
    find_heavy_hitters,
    mark_exact_duplicates,
)
from millrace.session import scoped_settings
from tests.llm.texts import DOCUMENT_SCHEMA
from tests.support import assert_same_rows, largest_task_share, run_sql, collect_tuples

DEDUP_COLUMNS = "doc_id", "keep_id", "group_size", "kept"


@pytest.mark.parametrize("heavy_share", [0.001, 0.3, 1])
def test_keeps_max_id_regardless_of_heavy_hitter_threshold(frame, heavy_share):
    hot_rows = [(1, "hot"), (9, "hot"), (9, "hot"), (None, "hot")]
    docs_df = frame(
        DOCUMENT_SCHEMA,
        *hot_rows,
        (2, None),
        (3, ""),
        (4, "Hot"),
        (None, "hot "),
        (None, "hot "),
    )
    marked_df = mark_exact_duplicates(docs_df, heavy_share=heavy_share)
    assert collect_tuples(marked_df, *DEDUP_COLUMNS) == [
        (None, None, 2, False),
        (None, None, 2, True),
        (None, 9, 4, False),
        (1, 9, 4, False),
        (2, 3, 2, False),
        (3, 3, 2, True),
        (4, 4, 1, True),
        (9, 9, 4, False),
        (9, 9, 4, True),
    ]
    expected_df = marked_df.filter("kept").select(docs_df.columns)
    assert_same_rows(
        drop_exact_duplicates(docs_df, heavy_share=heavy_share), expected_df
    )


def test_finds_heavy_hitters_when_digests_far_outnumber_counters(spark):
    digest_expr = "if(id % 3 = 0, 'third', if(id % 60 = 1, 'some', string(id DIV 2)))"
    digests_df = spark.range(60_000, numPartitions=8).selectExpr(
        "id doc_id", f"{digest_expr} text_sha256"
    )
    heavy_hitters_df = find_heavy_hitters(digests_df, 0.01)
    assert collect_tuples(heavy_hitters_df) == [
        ("some", 59_941, 1000),
        ("third", 59_997, 20_000),
    ]
    with pytest.raises(SettingsError):
        find_heavy_hitters(digests_df, 0)


def test_more_shuffle_partitions_lower_heavy_hitter_threshold(spark):
    digests_df = spark.range(10_000).selectExpr(
        "id doc_id", "string(greatest(id, 5)) text_sha256"
    )
    assert collect_tuples(find_heavy_hitters(digests_df)) == []
    with scoped_settings(spark, {"spark.sql.shuffle.partitions": 2000}):
        assert collect_tuples(find_heavy_hitters(digests_df)) == [("5", 5, 6)]


def test_duplicates_with_same_id_do_not_cause_partition_skew(spark):
    doc_id_expr = "if(id % 2 = 0, NULL, id)"
    docs_df = spark.range(16_000, numPartitions=8).selectExpr(
        f"{doc_id_expr} doc_id", "'' || doc_id text"
    )
    with scoped_settings(spark, {"spark.sql.files.minPartitionNum": 8}):
        duplicates_df = mark_exact_duplicates(docs_df).filter("doc_id IS NULL")
        assert largest_task_share(duplicates_df) < 0.3
    assert collect_tuples(
        duplicates_df.groupBy(*DEDUP_COLUMNS).count(), "kept", "count"
    ) == [(False, 7999), (True, 1)]


def test_normalizes_text_before_deduplication(numbered):
    deduplicated_df = drop_exact_duplicates(
        numbered("Same", "SAME", "other"), normalise=lower
    )
    assert collect_tuples(deduplicated_df) == [(1, "SAME"), (2, "other")]


def test_report_matches_reference_sql(spark, sample_dir):
    expected = run_sql(sample_dir, plans_sql.EXACT_DEDUP_SQL)
    assert_same_rows(plans.exact_duplicates(spark, sample_dir), expected)
