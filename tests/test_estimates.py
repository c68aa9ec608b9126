"""Tests that validate sketches against exact results and models on held-out data."""

from bisect import bisect_left, bisect_right

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import expr

from millrace import KeyedTable, drain, stream_table
from millrace.plans import monitoring, monitoring_sql, reporting, reporting_sql
from millrace.plans.dataset import CUTOVER
from millrace.reports.models import fit_duration, fit_failure_risk
from millrace.reports.scaling import fit_piecewise_linear
from millrace.streaming import monitors
from tests.support import assert_same_rows, collect_dicts, run_sql, collect_tuples

FEATURE_SCHEMA = (
    "input_rows bigint, cache_hit boolean, memory_pct double, "
    "cache_mode string, workers int, table_bytes bigint"
)
EDGE_CASE_FEATURES = [
    (None, None, None, None, None, None),
    (-1, True, float("nan"), "other", 0, -1),
    (2**62, False, float("inf"), "cached", 1, 2**62),
    (0, True, 0.0, "uncached", 4, 0),
]


@pytest.fixture(params=["large_dir", "odd_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture(params=["sf0.01", "sf0.1"])
def log_dir(request, test_data) -> str:
    """Return the path of a sample dataset with enough batches to train the models."""
    return str(test_data / request.param)


def read_logged_attempts(data_dir: str) -> pd.DataFrame:
    return run_sql(data_dir, reporting_sql.ATTEMPTS_WITH_RUNS).to_pandas()


def test_approx_distinct_keys_are_within_five_percent(spark, data_dir):
    estimates = collect_dicts(monitoring.approx_distinct_keys(spark, data_dir))
    exact_rows = collect_dicts(run_sql(data_dir, monitoring_sql.EXACT_HOURLY_ID_COUNTS))
    for estimate, exact in zip(estimates, exact_rows, strict=True):
        approx_counts = {
            n: pytest.approx(exact[n], rel=0.05) for n in ("hour_ids", "ids_so_far")
        }
        assert estimate == exact | approx_counts


def test_approx_key_overlap_is_within_three_percent(spark, data_dir):
    estimates = collect_dicts(monitoring.approx_key_overlap(spark, data_dir))
    exact_rows = collect_dicts(run_sql(data_dir, monitoring_sql.EXACT_ID_OVERLAP))
    for estimate, exact in zip(estimates, exact_rows, strict=True):
        assert estimate.pop("producer") == exact.pop("producer")
        assert estimate == pytest.approx(exact, rel=0.03)


def test_reports_all_hot_keys_and_no_infrequent_keys(spark, data_dir):
    counts = dict(
        collect_tuples(run_sql(data_dir, monitoring_sql.TOTALS_PER_ID).select([0, 1]))
    )
    total = sum(counts.values())
    reported = collect_tuples(monitoring.approx_hot_keys(spark, data_dir))
    assert {key for key, n in counts.items() if n >= 0.005 * total} <= {
        row[0] for row in reported
    }
    for key, estimate, total_rows in reported:
        assert counts[key] >= 0.003 * total and total_rows == total
        assert estimate == pytest.approx(counts[key], abs=0.001 * total)


def test_sketch_retains_early_hot_key_after_many_distinct_keys(spark, path):
    keys_df = spark.range(400_000, numPartitions=4).selectExpr(
        "string(greatest(id, 2000)) AS id"
    )
    keys_df.write.parquet(path("keys"))
    stream_df = stream_table(spark, path("keys"), options={"maxFilesPerTrigger": "1"})
    state = KeyedTable(spark, path("state"), "shard")
    sketches_df = monitors.frequent_key_sketches(stream_df)
    drain(
        sketches_df, state, path("checkpoint"), output_mode="update", state_partitions=2
    )
    report = collect_tuples(monitors.hot_key_report(state.read()))
    assert report == [("2000", pytest.approx(2001, abs=400), 400_000)]


def test_streaming_monitor_matches_batch_result_across_restarts(spark, odd_dir, path):
    records_df = spark.read.parquet(f"{odd_dir}/stream_records.parquet")
    state = KeyedTable(spark, path("state"), ["producer", "period"])
    for predicate in ("record_id < 40", "record_id >= 40"):
        records_df.where(predicate).write.mode("append").parquet(path("input"))
        periods_df = monitors.activity_periods(stream_table(spark, path("input")))
        drain(
            periods_df,
            state,
            path("checkpoint"),
            output_mode="update",
            state_partitions=2,
        )
    assert_same_rows(state.read(), monitors.activity_periods(records_df))


def test_latency_percentile_rank_error_is_within_half_a_percent(spark, data_dir):
    attempts = (
        read_logged_attempts(data_dir)
        .query("not failed")
        .dropna(subset=["duration_ms", "workload"])
    )
    hourly = attempts.groupby(
        ["cache_mode", attempts.started_at.dt.floor("h")]
    ).duration_ms
    groups = {key: sorted(durations) for key, durations in hourly}
    groups |= {
        (mode, None): sorted(group.duration_ms)
        for mode, group in attempts.groupby("cache_mode")
    }
    report = collect_tuples(reporting.approx_latency_percentiles(spark, data_dir))
    assert len(report) == len(groups)
    for mode, hour, count, *estimates in report:
        durations, rank_tolerance = groups[mode, hour], 0.005 * count + 1
        assert count == len(durations) and set(estimates) <= set(durations)
        for quantile, estimate in zip((0.5, 0.95, 0.99), estimates):
            min_rank = bisect_left(durations, estimate) + 1
            max_rank = bisect_right(durations, estimate)
            assert (
                min_rank - rank_tolerance
                <= quantile * count
                <= max_rank + rank_tolerance
            )


def test_duration_model_outperforms_mean_baseline(spark, log_dir):
    attempts = (
        read_logged_attempts(log_dir).query("not failed").dropna(subset=["duration_ms"])
    )
    attempts = attempts.assign(hit=attempts.cache_hit.eq(True))
    train = attempts[attempts.started_at < CUTOVER]
    holdout = attempts[attempts.started_at >= CUTOVER]
    baseline_ms = holdout.hit.map(train.groupby("hit").duration_ms.mean())
    predictions_df = reporting.batch_duration_model(spark, log_dir)
    predictions = predictions_df.toArrow().to_pandas()
    assert len(predictions) == len(holdout)
    mae = (predictions.predicted_ms - predictions.duration_ms).abs().mean()
    assert mae <= 0.6 * (baseline_ms - holdout.duration_ms).abs().mean()
    assert collect_tuples(
        reporting.batch_duration_model(spark, log_dir)
    ) == collect_tuples(predictions_df)


def area_under_curve(scores: pd.Series, labels: pd.Series) -> float:
    ranks = scores.rank(na_option="top")
    num_positives = labels.sum()
    return (ranks[labels].mean() - (num_positives + 1) / 2) / (
        len(labels) - num_positives
    )


def test_failure_model_meets_auc_and_brier_score_baselines(spark, log_dir):
    attempts = read_logged_attempts(log_dir)
    train = attempts[attempts.started_at < CUTOVER]
    holdout = attempts[attempts.started_at >= CUTOVER]
    predictions = reporting.batch_failure_model(spark, log_dir).toArrow().to_pandas()
    assert len(predictions) == len(holdout) and predictions.risk.between(0, 1).all()
    baseline_auc = area_under_curve(holdout.memory_pct, holdout.failed)
    assert area_under_curve(predictions.risk, predictions.failed) >= baseline_auc - 0.03
    baseline_brier_score = ((train.failed.mean() - holdout.failed) ** 2).mean()
    assert ((predictions.risk - predictions.failed) ** 2).mean() <= baseline_brier_score


@pytest.mark.parametrize("labels", [[], [1], [0, 0, 0, 0], [1, 1, 1, 1], [0, 1, 0, 1]])
def test_models_handle_edge_case_features_and_small_training_sets(frame, labels):
    rows = [
        (*features, 100 * label, bool(label))
        for features, label in zip(EDGE_CASE_FEATURES, labels)
    ]
    train_df = frame(f"{FEATURE_SCHEMA}, duration_ms bigint, failed boolean", *rows)
    prediction_cols = fit_duration(train_df).alias("duration"), fit_failure_risk(
        train_df
    ).alias("risk")
    for duration, risk in collect_tuples(
        frame(FEATURE_SCHEMA, *EDGE_CASE_FEATURES).select(*prediction_cols)
    ):
        if labels:
            assert 0 <= duration < float("inf") and 0 <= risk <= 1
        else:
            assert duration is None and risk is None


@pytest.mark.usefixtures("as_if_large")
def test_piecewise_linear_fit_recovers_exact_breakpoint(spark):
    points_df = spark.range(100).selectExpr(
        "'w' AS workload", "1e9 + 10 * id AS x", "1 + id % 3 AS n"
    )
    points_df = points_df.withColumn(
        "y", expr("5 + 2 * x + 3 * greatest(0, x - (1e9 + 600))")
    )
    (fit,) = collect_dicts(fit_piecewise_linear(points_df, ["workload"]))
    assert fit["bend"] == 1e9 + 600
    assert (fit["slope"], fit["extra_slope"]) == pytest.approx((2, 3))


def test_fitted_threshold_has_no_higher_squared_error_than_any_decile(spark, log_dir):
    required_cols = ["workload", "cache_hit", "input_rows", "duration_ms"]
    attempts = (
        read_logged_attempts(log_dir).query("not failed").dropna(subset=required_cols)
    )
    groups = {
        k: group
        for k, group in attempts.groupby(required_cols[:2])
        if group.input_rows.nunique() >= 30
    }
    fits = collect_tuples(reporting.scaling_threshold_fit(spark, log_dir))
    assert len(fits) == len(groups) > 0
    for workload, cache_hit, num_batches, threshold, *coefficients in fits:
        x, y = groups[workload, cache_hit][required_cols[2:]].to_numpy(float).T
        deciles = np.sort(x)[[-(-k * len(x) // 10) - 1 for k in range(1, 10)]]
        design_matrix, *decile_matrices = (
            np.column_stack([np.ones_like(x), x, np.maximum(x - knot, 0)])
            for knot in [threshold, *deciles]
        )
        min_sse = min(
            ((matrix @ np.linalg.lstsq(matrix, y)[0] - y) ** 2).sum()
            for matrix in decile_matrices
        )
        assert num_batches == len(x) and x.min() <= threshold <= x.max()
        assert ((design_matrix @ coefficients - y) ** 2).sum() <= min_sse * (1 + 1e-6)
