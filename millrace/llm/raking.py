"""Iterative proportional fitting (Deming and Stephan, 1940) of sampling probabilities.

A cell is one combination of target values and its token count. Its sampling probability is the
product of one factor per value, capped at 1. The cap is applied during fitting, so calibration
reflects the probabilities actually used. ``rake`` fits a small list of cells in memory, and
``rake_table`` runs the same algorithm with aggregations and joins on a DataFrame of any size.
"""

import logging
import math
from collections.abc import Mapping, Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, least, lit, when

from millrace.operators.skew import lookup_join
from millrace.workspace import materialize

log = logging.getLogger(__name__)

_MAX_SWEEPS = 1000
_TOLERANCE = 1e-9
_MAX_FACTOR = 1e30

# Initial factor for values that must be fully sampled, as raking converges to the cap too slowly.
_SATURATION_FACTOR = 1e12

# Each distributed step is a Spark job, so stop once a sweep moves at most this fraction of tokens.
_TABLE_TOLERANCE = 1e-6

_EXPECTED_TOKENS_SQL = "tokens * least(factor, 1)"

# Unnormalised weights by value. The None key covers null and all unlisted values.
Weights = Mapping[str | None, float]


def rake(
    cells: Sequence[tuple], targets: Mapping[str, Weights], sample_fraction: float
) -> dict[str, Weights]:
    """Fit and return the per-value sampling factors for each target.

    Args:
        cells: Tuples of one value per target, followed by that combination's token count.
    """
    tokens = np.array([cell[-1] for cell in cells], float)
    margins = [
        _Margin(weights, [cell[i] for cell in cells])
        for i, weights in enumerate(targets.values())
    ]

    def get_expected_tokens() -> np.ndarray:
        return tokens * np.minimum(math.prod(m.factors[m.of_cell] for m in margins), 1)

    eligible_tokens = get_expected_tokens()
    budget = min(sample_fraction * tokens.sum(), eligible_tokens.sum())
    margin_targets = [
        margin.within_supply(eligible_tokens, budget) for margin in margins
    ]
    for margin, target in zip(margins, margin_targets):
        margin.factors[(target > 0) & (target >= margin.totals(eligible_tokens))] = (
            _SATURATION_FACTOR
        )
    for _ in range(_MAX_SWEEPS):
        prev_tokens = get_expected_tokens()
        for margin, target in zip(margins, margin_targets):
            margin.scale_to(target, get_expected_tokens())
        # Conflicting targets would make the factors diverge indefinitely.
        has_diverged = max(margin.factors.max() for margin in margins) > _MAX_FACTOR
        if (
            has_diverged
            or np.abs(get_expected_tokens() - prev_tokens).sum() <= _TOLERANCE * budget
        ):
            break
    for name, margin in zip(targets, margins):
        _warn_if_off_target(
            name,
            np.abs(margin.totals(get_expected_tokens()) - margin.shares * budget).max(),
            budget,
        )
    return {
        name: dict(zip(m.values, m.factors.tolist()))
        for name, m in zip(targets, margins)
    }


def rake_table(
    cells: DataFrame, targets: Mapping[str, Column], sample_fraction: float
) -> DataFrame:
    """Return each cell's values and sampling ``probability``, collecting only scalar aggregates.

    Args:
        cells: One column per target, followed by that combination's ``tokens`` count.
            Must contain at least one row.
        targets: A weight expression per target, over the ``value`` and ``tokens`` columns.
    """
    axes = cells.columns[:-1]
    cells = materialize(cells, "cells")
    margins = {}
    for axis, weight in zip(axes, targets.values()):
        values = cells.groupBy(col(axis).alias("value")).agg(
            F.sum("tokens").alias("tokens")
        )
        margins[axis] = materialize(
            values.select("value", weight.alias("weight")), "margin"
        )
    cells = cells.withColumn("factor", lit(1.0))
    for axis, margin in margins.items():
        cells = _scale_factors(cells, axis, margin, "sign(weight)")
    total_tokens, eligible_tokens = cells.selectExpr(
        "sum(tokens)", f"sum({_EXPECTED_TOKENS_SQL})"
    ).first()
    budget = min(sample_fraction * total_tokens, eligible_tokens)
    margins = {
        axis: _with_goals(_with_totals(margins[axis], cells, axis), budget)
        for axis in axes
    }
    for axis, margin in margins.items():
        cells = _scale_factors(
            cells,
            axis,
            margin,
            f"if(goal > 0 AND goal >= supply, {_SATURATION_FACTOR}D, 1)",
        )
    for _ in range(_MAX_SWEEPS):
        cells = cells.withColumn("before", expr(_EXPECTED_TOKENS_SQL))
        for axis, margin in margins.items():
            totals = _with_totals(margin, cells, axis)
            cells = _scale_factors(
                cells, axis, totals, "if(total > 0, goal / total, 1)"
            )
        (token_delta,) = cells.selectExpr(
            f"sum(abs({_EXPECTED_TOKENS_SQL} - before))"
        ).first()
        if token_delta <= _TABLE_TOLERANCE * budget:
            break
    for name, axis in zip(targets, axes):
        totals = _with_totals(margins[axis], cells, axis)
        _warn_if_off_target(
            name, totals.selectExpr("max(abs(total - wanted))").first()[0], budget
        )
    return cells.select(*axes, expr("least(factor, 1) AS probability"))


class _Margin:
    """One dimension of the contingency table: its values, target shares and factors."""

    def __init__(self, weights: Weights, cell_values: Sequence[str | None]):
        weights = {None: 0.0, **weights}
        self.values = list(weights)
        self.shares = np.array(list(weights.values()), float) / sum(weights.values())
        self.factors = (self.shares > 0).astype(float)
        index = {value: i for i, value in enumerate(self.values)}
        self.of_cell = np.array([index[value] for value in cell_values], int)

    def totals(self, tokens: np.ndarray) -> np.ndarray:
        return np.bincount(self.of_cell, tokens, len(self.values)).astype(float)

    def within_supply(self, tokens: np.ndarray, budget: float) -> np.ndarray:
        """Allocate the budget by share, redistributing whatever exceeds a value's token supply."""
        supply = self.totals(tokens)
        allocation = np.zeros(len(self.values))
        uncapped = self.shares > 0
        while uncapped.any():
            remaining_budget = budget - allocation[~uncapped].sum()
            shares = self.shares[uncapped]
            allocation[uncapped] = remaining_budget * shares / shares.sum()
            capped = allocation > supply
            if not capped.any():
                break
            allocation[capped], uncapped = supply[capped], uncapped & ~capped
        return allocation

    def scale_to(self, target: np.ndarray, tokens: np.ndarray) -> None:
        """Run one raking step, rescaling the factors towards the target totals."""
        totals = self.totals(tokens)
        has_tokens = totals > 0
        self.factors[has_tokens] *= target[has_tokens] / totals[has_tokens]


def _with_totals(margin: DataFrame, cells: DataFrame, axis: str) -> DataFrame:
    """Add ``total``: the current expected token count for each value, including null."""
    expected_df = cells.select(
        col(axis).alias("value"), expr(_EXPECTED_TOKENS_SQL).alias("total")
    )
    union_df = margin.unionByName(expected_df, allowMissingColumns=True)
    return union_df.groupBy("value").agg(
        *(F.sum(name).alias(name) for name in union_df.columns[1:])
    )


def _with_goals(margin: DataFrame, budget: float) -> DataFrame:
    """Return each value's budget share (``wanted``) and allocation (``goal``) within ``supply``."""
    margin = materialize(margin, "margin")
    supply = col("total")
    weight = col("weight")
    tokens_per_weight = 0.0
    while True:
        capped = supply <= tokens_per_weight * weight
        sums = F.sum(when(capped, supply).otherwise(0)), F.sum(when(~capped, weight))
        capped_tokens, uncapped_weight, total_weight = margin.agg(
            *sums, F.sum(weight)
        ).first()
        if not uncapped_weight or (
            budget - capped_tokens
        ) / uncapped_weight <= tokens_per_weight * (1 + _TOLERANCE):
            break
        tokens_per_weight = (budget - capped_tokens) / uncapped_weight
    requested = budget / (total_weight or 1) * weight
    allocation = least(supply, tokens_per_weight * weight)
    return margin.select("value", requested, allocation, supply).toDF(
        "value", "wanted", "goal", "supply"
    )


def _scale_factors(
    cells: DataFrame, axis: str, margin: DataFrame, scale_expr: str
) -> DataFrame:
    """Multiply each cell's factor by ``scale_expr`` over its margin row, then materialize."""
    joined_df = lookup_join(
        cells,
        margin.selectExpr("value", f"{scale_expr} AS step"),
        {axis: "value"},
        null_safe=True,
    )
    factor = least(col("factor") * col("step"), lit(_MAX_FACTOR))
    return materialize(
        joined_df.withColumn("factor", factor).select(cells.columns), "cells"
    )


def _warn_if_off_target(name: str, deviation: float, budget: float) -> None:
    if deviation > 0.001 * budget:
        log.warning(
            "A share of %s misses its target by %.1f%%", name, 100 * deviation / budget
        )
