"""Models that predict batch duration and failure risk from features known at batch start.

Both are fitted with MLlib and returned as plain column expressions, so they can score batch or
streaming DataFrames. Inputs need the ``BATCH_FEATURES`` and ``RUN_FEATURES`` columns (nullable).
"""

from collections.abc import Sequence

from pyspark.ml import Estimator
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    exp,
    greatest,
    lit,
    log,
    when,
)

from millrace.execution import persisted

BATCH_FEATURES = ["input_rows", "cache_hit", "memory_pct"]
RUN_FEATURES = ["cache_mode", "workers", "table_bytes"]

# Batch sizes, as multiples of the mean, above which the per-row cost may increase.
_KNOTS = (1.0, 2.0, 3.0)


def fit_duration(train_df: DataFrame) -> Column:
    """Return an expression that predicts ``duration_ms``, or null if the training set is empty.

    Duration is modelled as row processing time, which grows faster in large batches, plus
    dimension load time. Each has a serial term and terms that shrink with the worker count.
    """
    with persisted(train_df):
        inputs, row_count, mean_ms = _impute_features(train_df, "duration_ms")
        if row_count < 2:
            return lit(None if mean_ms is None else max(mean_ms, 0)).cast("double")
        size, cache_miss = inputs["size"], inputs["loads"]
        cost_terms = [size, cache_miss, cache_miss * inputs["table_size"]]
        cost_terms += [greatest(size - knot, lit(0.0)) for knot in _KNOTS]
        features = [
            term / F.pow(inputs["workers"], p)
            for term in cost_terms
            for p in (0, 0.5, 1)
        ]
        # Variance grows with the amount of work, so give small batches more weight.
        weighted_df = train_df.withColumn("weight", 1 / (1 + size + 4 * cache_miss))
        estimator = LinearRegression(
            solver="normal", regParam=1e-3 * abs(mean_ms), weightCol="weight"
        )
        return greatest(_fit(estimator, weighted_df, features, "duration_ms"), lit(0.0))


def fit_failure_risk(train_df: DataFrame) -> Column:
    """Return an expression for the probability of ``failed``, or null if the training set is empty.

    Failures are rare, so the model has only three features: memory use, batch size and cache miss.
    """
    with persisted(train_df):
        inputs, row_count, failure_rate = _impute_features(train_df, "failed")
        if failure_rate in (None, 0, 1):
            return lit(failure_rate).cast("double")
        features = [inputs["memory"], log(0.1 + inputs["size"]), inputs["loads"]]
        log_odds = _fit(
            LogisticRegression(regParam=1 / row_count), train_df, features, "failed"
        )
        return 1 / (1 + exp(-log_odds))


def _impute_features(
    train_df: DataFrame, label_col: str
) -> tuple[dict[str, Column], int, float | None]:
    """Return the features (imputed and scaled by training means), row count and label mean."""
    raw_features = {
        "size": when(col("input_rows") >= 0, col("input_rows")),
        "table_size": when(col("table_bytes") >= 0, col("table_bytes")),
        "workers": when(col("workers") > 0, col("workers")),
        "memory": when(col("memory_pct").between(0, 100), col("memory_pct")),
    }
    mean_exprs = (
        avg(value) for value in [col(label_col).cast("double"), *raw_features.values()]
    )
    row_count, label_mean, *feature_means = train_df.agg(
        count("*"), *mean_exprs
    ).first()
    inputs = {
        name: coalesce(value / _round_for_determinism(mean or 1), lit(1.0))
        for (name, value), mean in zip(raw_features.items(), feature_means)
    }
    cache_miss = coalesce(~col("cache_hit"), ~col("cache_mode").eqNullSafe("cached"))
    return (
        inputs | {"loads": cache_miss.cast("double")},
        row_count,
        label_mean and _round_for_determinism(label_mean),
    )


def _fit(
    estimator: Estimator,
    train_df: DataFrame,
    features: Sequence[Column],
    label_col: str,
) -> Column:
    assembled_df = train_df.withColumns(
        {
            "features": array_to_vector(array(*features)),
            "label": col(label_col).cast("double"),
        }
    )
    model = estimator.fit(assembled_df)
    terms = (
        _round_for_determinism(coef) * feature
        for coef, feature in zip(model.coefficients, features)
    )
    return sum(terms, lit(_round_for_determinism(model.intercept)))


def _round_for_determinism(value: float) -> float:
    """Round to 5 significant digits to remove floating-point noise from task summation order."""
    return float(f"{value:.5g}")
