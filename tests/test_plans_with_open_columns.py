"""Tests for plans that reference SQL can only partly verify, and for plans with non-default settings."""

import json

import pytest

from millrace.plans import (
    caching,
    caching_sql,
    ingestion,
    ingestion_sql,
    replication,
    replication_sql,
    reporting,
    reporting_sql,
)
from millrace.plans.dataset import table
from millrace.reports.lifetimes import simulate_cache_ttls
from millrace.reports.performance import Prices
from tests.support import assert_same_rows, collect_dicts, run_sql, collect_tuples


@pytest.fixture(params=["small_dir", "odd_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def test_rescued_json_parses_to_original_value(spark, data_dir):
    def parse_raw_json(result) -> list[dict]:
        return [
            row | {"raw_json": json.loads(row["raw_json"])}
            for row in collect_dicts(result)
        ]

    expected = run_sql(data_dir, ingestion_sql.UNKNOWN_FIELDS)
    assert parse_raw_json(
        ingestion.json_rescued_fields(spark, data_dir)
    ) == parse_raw_json(expected)


def test_records_metrics_for_every_batch_in_both_cache_modes(spark, data_dir):
    metrics_df = caching.batch_metrics_record(spark, data_dir).filter(
        "duration_ms >= 0"
    )
    expected = run_sql(data_dir, caching_sql.BATCH_SIZES_PER_CACHE_MODE)
    assert_same_rows(metrics_df.drop("duration_ms"), expected)


def test_memory_guard_respects_threshold_without_changing_results(spark, data_dir):
    metrics_df = caching.cache_memory_guard(spark, data_dir)
    expected = run_sql(data_dir, caching_sql.ROWS_PER_MEMORY_THRESHOLD)
    assert_same_rows(metrics_df.select(expected.schema.names), expected)
    for threshold in (0, 80):
        was_cached = False
        for row in collect_dicts(metrics_df.filter(f"threshold_pct = {threshold}")):
            assert (row["held_bytes"] > 0) == was_cached
            was_cached = row["cache_mode"] == "cached"
            assert was_cached == (row["memory_pct"] <= threshold)
        assert was_cached == bool(threshold)


def test_backlog_is_processed_in_batches_of_sixty_commits(spark, data_dir):
    progress_df = replication.replicate_catch_up(spark, data_dir).filter(
        "duration_ms >= 0"
    )
    expected = run_sql(data_dir, replication_sql.PROGRESS_PER_SIXTY_COMMITS)
    assert_same_rows(progress_df.drop("duration_ms"), expected)


def test_distributed_ttl_simulation_matches_sql_for_long_runs(spark, odd_dir):
    simulation_df = simulate_cache_ttls(
        table(spark, odd_dir, "batch_log"), max_folded=12
    )
    assert_same_rows(
        simulation_df, run_sql(odd_dir, reporting_sql.LOADS_AND_STALE_BATCHES_PER_TTL)
    )


def test_cost_comparison_uses_custom_prices(spark, odd_dir):
    costs_df = reporting.cost_comparison(spark, odd_dir, Prices(0, 0, 10, 4))
    assert collect_tuples(costs_df, "factor", "uncached", "cached", "savings_pct") == [
        ("compute", 10, 4, 60),
        ("network", 0, 0, None),
        ("storage", 0, 0, None),
        ("total", 10, 4, 60),
    ]
