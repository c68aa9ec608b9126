"""Corpus sampling to target token shares across multiple dimensions, using only SQL functions.

Sources, languages and topics are correlated, so weighting them independently misses the targets.
Iterative proportional fitting (raking) scales the token totals until all marginals match, which
gives each document its sampling probability.
"""

import math
from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    array_max,
    array_position,
    coalesce,
    col,
    create_map,
    desc,
    greatest,
    grouping,
    least,
    lit,
    lower,
    size,
    split,
    transform,
    try_element_at,
    when,
)

from millrace.errors import SettingsError
from millrace.functions.columns import column
from millrace.llm.columns import (
    unnest_row,
    nest_row,
    or_empty,
    deterministic_uniform,
    words,
)
from millrace.llm.raking import Weights, rake, rake_table
from millrace.operators.skew import lookup_join
from millrace.workspace import materialize

# Driver collection limits for values per column and for combinations. Larger sets stay distributed.
LISTED_VALUES, LISTED_CELLS = 1000, 100_000

# A negligible weight that prevents values with no tokens from being excluded.
_EPSILON = 1e-9


class TemperatureWeights(NamedTuple):
    """Weights equal to each value's token count to a ``power``: 1 keeps the mix, 0 is uniform.

    By default, every value including null gets its own weight, regardless of cardinality. If
    ``largest`` is set, only that many top values do, and the rest are pooled with null.
    """

    power: float
    largest: int | None = None


def keyword_topic(
    text: Column | str, keywords: Mapping[str, str], default: str
) -> Column:
    """Return the topic with the most distinct keyword matches. Ties go to the first listed.

    Args:
        keywords: Space-separated, lower-case keywords for each topic.
    """
    all_keywords = lit(" ".join(keywords.values()).split())
    matched_keywords = array_intersect(
        split(lower(or_empty(text)), r"\P{L}+"), all_keywords
    )

    def select_topic(matches: Column) -> Column:
        match_counts = (
            size(array_intersect(matches, lit(terms.split())))
            for terms in keywords.values()
        )
        scores = array(lit(0), *match_counts)
        return lit([default, *keywords])[array_position(scores, array_max(scores)) - 1]

    # Bind the matches to a lambda argument so they are evaluated once, not once per topic.
    return transform(array(matched_keywords), select_topic)[0]


def mix_documents(
    docs: DataFrame,
    targets: Mapping[str, Weights | TemperatureWeights],
    sample_fraction: float,
    *,
    tokens: Column | None = None,
    seed: int = 0,
    listed_cells: int = LISTED_CELLS,
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """Sample documents so that the expected token distribution matches the targets.

    Sampling is without replacement. A value with too few tokens for its target is fully sampled,
    and the other values cover the shortfall. Shortfalls and conflicting targets are logged. A value
    without a weight is never sampled. Documents with no tokens are sampled at their stratum's rate,
    and rows with the same id and text get the same random draw. Empty input gives empty output.
    The texts are read once and never shuffled.

    Args:
        targets: The value weights for each column to balance. Values are compared as strings.
        sample_fraction: The fraction of all tokens to sample (``keep_share`` in error messages).
        tokens: A document's token count, by default its word count. Null is treated as zero.
        listed_cells: Maximum number of value combinations whose token totals are fitted on the
            driver. Above this, the fit is distributed, which is slower but gives the same shares.
        keep: The input columns to return, by default all.

    Returns:
        The ``keep`` columns plus ``n_tokens``, ``probability`` and ``sampled``, which replace any
        of the same name.
    """
    if not targets or not 0 < sample_fraction <= 1:
        raise SettingsError(
            "Give at least one target, and a keep_share above 0 and at most 1"
        )
    tokens = size(words("text")) if tokens is None else tokens
    axes = {f"axis_{i}": name for i, name in enumerate(targets)}
    df = nest_row(
        docs,
        keep,
        n_tokens=greatest(tokens.cast("bigint"), lit(0)),
        draw=deterministic_uniform("doc_id", "text", seed=seed),
        **{axis: column(name).cast("string") for axis, name in axes.items()},
    )
    df = materialize(df, "mixture")
    df = _with_probability(df, axes, targets, sample_fraction, listed_cells)
    df = df.withColumn("sampled", col("draw") < col("probability"))
    return unnest_row(df, "n_tokens", "probability", "sampled")


def _with_probability(
    df: DataFrame,
    axes: Mapping[str, str],
    targets: Mapping[str, Weights | TemperatureWeights],
    sample_fraction: float,
    listed_cells: int,
) -> DataFrame:
    """Fit and add ``probability``, as an expression for low cardinality or otherwise by a join."""
    weights = {
        axis: _resolve_weights(df, axis, targets[name]) for axis, name in axes.items()
    }
    df = df.withColumns(
        {axis: _pool_unlisted_values(axis, w) for axis, w in weights.items() if w}
    )
    cells = df.groupBy(*axes).agg(F.sum("n_tokens").alias("tokens"))
    if (
        all(weights.values())
        and len(collected := cells.take(listed_cells + 1)) <= listed_cells
    ):
        weights_by_column = dict(zip(targets, weights.values()))
        factors = rake(
            sorted(map(tuple, collected), key=repr), weights_by_column, sample_fraction
        )
        product = math.prod(
            _lookup_factor(axis, factors[name]) for axis, name in axes.items()
        )
        return df.withColumn("probability", least(product, lit(1.0)))

    def build_weight_expr(axis: str) -> Column:
        if weights[axis]:
            return _lookup_factor("value", {None: 0.0, **weights[axis]}).cast("double")
        temperature_weight = F.pow("tokens", lit(targets[axes[axis]].power))
        return when(col("tokens") > 0, temperature_weight).otherwise(_EPSILON)

    fitted = rake_table(
        cells,
        {name: build_weight_expr(axis) for axis, name in axes.items()},
        sample_fraction,
    )
    join_keys = {axis: f"cell_{axis}" for axis in axes}
    return lookup_join(
        df, fitted.withColumnsRenamed(join_keys), join_keys, null_safe=True
    )


def _resolve_weights(
    df: DataFrame, axis: str, target: Weights | TemperatureWeights
) -> Weights | None:
    """Return the weights of a column's values, or None if there are too many to collect."""
    if not isinstance(target, TemperatureWeights):
        if not sum(target.values()) > 0 or min(target.values()) < 0:
            raise SettingsError(f"Weights must not be negative, nor all zero: {target}")
        return {
            None if value is None else str(value): weight
            for value, weight in target.items()
        }
    max_values = LISTED_VALUES if target.largest is None else target.largest
    top_rows = (
        df.rollup(axis)
        .agg(F.sum("n_tokens").alias("tokens"), grouping(axis).alias("is_total"))
        .filter(col(axis).isNotNull() | (col("is_total") == 1))
        .orderBy(desc("tokens"), axis)
        .take(max_values + 2)
    )
    if target.largest is None and len(top_rows) > max_values + 1:
        return None
    token_counts = {value: n for value, n, _ in top_rows[: max_values + 1]}
    total = token_counts.pop(None, 0)
    token_counts[None] = total - sum(token_counts.values())
    weights = {value: n**target.power for value, n in token_counts.items() if n}
    return (
        dict.fromkeys(token_counts, _EPSILON * min(weights.values(), default=1))
        | weights
    )


def _pool_unlisted_values(axis: str, weights: Weights) -> Column:
    return when(
        col(axis).isin([value for value in weights if value is not None]), col(axis)
    )


def _lookup_factor(axis: str, factors: Weights) -> Column:
    map_args = [
        lit(item) for entry in factors.items() if entry[0] is not None for item in entry
    ]
    default = lit(factors[None])
    return (
        coalesce(try_element_at(create_map(*map_args), axis), default)
        if map_args
        else default
    )
