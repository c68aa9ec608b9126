"""Estimate the batch size at which a workload stops scaling linearly."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, expr, struct

from millrace.execution import materialize_if_large
from millrace.operators.ordered import with_running_aggregates
from millrace.operators.skew import lookup_join
from millrace.reports.log import get_successful_attempts, with_run_columns

MIN_BATCH_SIZES = 30

# Relative tolerance within which the hinge term is collinear with the linear terms and ignored.
_COLLINEAR = 1e-9


def fit_scaling_thresholds(
    log_df: DataFrame, runs: DataFrame, min_batch_sizes: int = MIN_BATCH_SIZES
) -> DataFrame:
    """Fit a single-knot piecewise linear model of batch duration per workload and ``cache_hit``.

    duration_ms = base_ms + ms_per_row * rows + extra_ms_per_row * max(0, rows - threshold_rows)

    Args:
        min_batch_sizes: Groups with fewer distinct batch sizes are skipped.
    """
    group_cols = ["workload", "cache_hit"]
    required_cols = [*group_cols, "input_rows", "duration_ms"]
    points = (
        get_successful_attempts(
            with_run_columns(log_df, runs, "workload").dropna(subset=required_cols),
            *required_cols,
        )
        .groupBy(*group_cols, "input_rows")
        .agg(count("*").alias("n"), avg("duration_ms").alias("y"))
        .selectExpr(*group_cols, "double(input_rows) AS x", "y", "n")
    )
    return fit_piecewise_linear(
        materialize_if_large(points, "points"), group_cols, min_batch_sizes
    ).selectExpr(
        *group_cols,
        "rows AS batches",
        "bend AS threshold_rows",
        "intercept AS base_ms",
        "slope AS ms_per_row",
        "extra_slope AS extra_ms_per_row",
    )


def fit_piecewise_linear(
    points: DataFrame, keys: Sequence[str], min_points: int = 2
) -> DataFrame:
    """Fit y = intercept + slope * x + extra_slope * max(0, x - bend) per group by least squares.

    Every x from the first to the ninth decile is a candidate knot (``bend``), which excludes
    outliers at either end. Running sums give each candidate's error in closed form, in a single
    ordered pass.

    Args:
        points: One row per group and ``x``, with the sample count ``n`` and sample mean ``y``.
    """
    centred_df = _centre(points, keys).filter(col("points") >= min_points)
    moments = {
        "n": "n",
        "x": "n * dx",
        "xx": "n * dx * dx",
        "y": "n * dy",
        "xy": "n * dx * dy",
    }
    candidates = with_running_aggregates(
        centred_df,
        keys,
        ["x"],
        {f"low_{name}": (F.sum, expr(term)) for name, term in moments.items()},
        totals={f"all_{name}": expr(moments[name]) for name in ("xx", "xy")},
    ).fillna(0, [f"low_{name}" for name in moments])

    # The running sums cover the points below the knot, so the fit uses the mirrored hinge
    # g = max(0, bend - x), which differs from max(0, x - bend) only by a linear term.
    fit_exprs = {
        "g": "dx * low_n - low_x",
        "gg": "dx * dx * low_n - 2 * dx * low_x + low_xx",
        "gx": "dx * low_x - low_xx",
        "gy": "dx * low_y - low_xy",
        "free_gg": "gg - g * g / rows - try_divide(gx * gx, all_xx)",
        "free_gy": "gy - try_divide(gx * all_xy, all_xx)",
        "extra_slope": f"if(free_gg > {_COLLINEAR} * gg, free_gy / free_gg, 0)",
        "slope": "coalesce(try_divide(all_xy - extra_slope * gx, all_xx), 0) - extra_slope",
        "intercept": "mean_y + extra_slope * (dx - g / rows) - slope * mean_x",
        "error_saved": "extra_slope * free_gy",
    }
    fits = candidates.filter(
        "10 * (low_n + n) >= rows AND 10 * low_n < 9 * rows"
    ).selectExpr(
        "*",
        "x AS bend",
        *(f"{formula} AS {name}" for name, formula in fit_exprs.items()),
    )
    best_fit = F.max(struct("error_saved", "bend", "intercept", "slope", "extra_slope"))
    return (
        fits.groupBy(*keys, "rows")
        .agg(best_fit.alias("best"))
        .select(*keys, "rows", "best.*")
    )


def _centre(points: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add ``dx`` and ``dy``, the deviations from the group means, for numerical stability."""
    join_keys = {key: f"_{key}" for key in keys}
    means = points.groupBy(
        *(col(key).alias(alias) for key, alias in join_keys.items())
    ).agg(
        count("*").alias("points"),
        F.sum("n").alias("rows"),
        expr("sum(n * x) / sum(n) AS mean_x"),
        expr("sum(n * y) / sum(n) AS mean_y"),
    )
    joined_df = lookup_join(points, means, join_keys).drop(*join_keys.values())
    return joined_df.selectExpr("*", "x - mean_x AS dx", "y - mean_y AS dy")
