"""Tests for window aggregates and percentiles over groups too large for a single task."""

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc

from millrace.operators.keyed import last_per_key
from millrace.operators.ordered import with_running_aggregates
from millrace.operators.percentiles import summarize_distribution
from millrace.session import scoped_settings
from tests.support import (
    assert_same_rows,
    largest_task_share,
    physical_plan,
    collect_dicts,
    collect_tuples,
)

pytestmark = pytest.mark.usefixtures("as_if_large")


@pytest.fixture
def rows(spark):
    """Return a skewed DataFrame in which half of the keys and every fifth value are null."""
    return spark.range(6000, numPartitions=8).selectExpr(
        "id",
        "if(id % 2 = 0, NULL, id % 700) AS key",
        "if(id % 5 = 0, NULL, hash(id) % 900) AS n",
    )


def test_running_aggregates_match_native_window_without_skew(spark, rows):
    key_window = Window.partitionBy("key")
    n = col("n")
    preceding = key_window.orderBy(desc("id")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    expected_df = rows.withColumns(
        {
            "sum": F.sum(n).over(preceding),
            "least": F.min(n).over(preceding),
            "all": F.sum(n).over(key_window),
        }
    )
    aggregates = {"sum": (F.sum, n), "least": (F.min, n)}
    with scoped_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        actual_df = with_running_aggregates(
            rows, ["key"], [desc("id")], aggregates, totals={"all": n}
        )
        assert_same_rows(actual_df, expected_df)
        assert largest_task_share(actual_df.filter("`all` IS NOT NULL")) < 0.3


def test_percentiles_are_exact(rows):
    non_null_df = rows.dropna(subset=["n"])
    pairs = collect_tuples(non_null_df, "key", "n")
    summaries = collect_dicts(summarize_distribution(non_null_df, ["key"], "n", 0.95))
    assert len(summaries) == len(dict(pairs))
    for summary in summaries:
        values = [n for key, n in pairs if key == summary["key"]]
        assert summary["percentile"] == pytest.approx(np.percentile(values, 95))
        assert (summary["count"], summary["sum"]) == (len(values), sum(values))


def test_last_per_key_uses_partial_aggregation_before_shuffle(rows):
    plan = physical_plan(last_per_key(rows, "key", ["id"]))
    assert "partial_max_by" in plan and "Window" not in plan


def test_last_per_key_is_deterministic_without_order_columns(frame):
    versions = [("a", {"k": 1}), ("a", None), ("a", {"k": 2})]
    forward_result, reverse_result = (
        collect_tuples(
            last_per_key(frame("id string, extra map<string, int>", *input_rows), "id")
        )
        for input_rows in (versions, versions[::-1])
    )
    assert len(forward_result) == 1 and forward_result == reverse_result
