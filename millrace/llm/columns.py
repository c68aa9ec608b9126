"""Column expressions for documents, and helpers to avoid name collisions with input columns."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_remove,
    coalesce,
    col,
    lit,
    shiftrightunsigned,
    split,
    struct,
    xxhash64,
)

from millrace.execution import repartition_for_compute
from millrace.functions.columns import columns

_MIN_TASK_BYTES = 256 << 10


def or_empty(text: Column | str) -> Column:
    """Replace null text with the empty string."""
    return coalesce(text, lit(""))


def words(text: Column | str) -> Column:
    """Split text into words on ASCII whitespace. Null text produces an empty array."""
    return array_remove(split(or_empty(text), r"\s+"), "")


def deterministic_uniform(*keys: Column | str, seed: int = 0) -> Column:
    """Hash the keys to a pseudorandom number in [0, 1) that is stable across task retries."""
    return shiftrightunsigned(xxhash64(lit(seed), *keys), 11) / float(1 << 53)


def non_text_columns(docs: DataFrame) -> list[str]:
    """Return all column names except ``text``."""
    return [name for name in docs.columns if name.lower() != "text"]


def tie_breaker(docs: DataFrame) -> Column:
    """Build a sort key for rows with equal id and text from their other columns, of any type."""
    return struct(columns(non_text_columns(docs))).cast("string")


def repartition_small_input(docs: DataFrame) -> DataFrame:
    """Repartition input read from one small file, which would otherwise run as a single task."""
    repartitioned_df = repartition_for_compute(docs, _MIN_TASK_BYTES)
    return (
        repartitioned_df
        if repartitioned_df is not docs and len(docs.inputFiles()) == 1
        else docs
    )


def nest_row(
    docs: DataFrame, keep: Sequence[str] | None = None, **extra_cols: Column
) -> DataFrame:
    """Nest the ``keep`` columns (default: all) in a ``row`` struct, alongside ``extra_cols``."""
    row = struct(columns(docs.columns if keep is None else keep)).alias("row")
    return docs.select(row, *(value.alias(name) for name, value in extra_cols.items()))


def unnest_row(df: DataFrame, *result_cols: str) -> DataFrame:
    """Undo ``nest_row`` and add ``result_cols``, replacing input columns of the same name."""
    row_cols = [
        name
        for name in df.schema["row"].dataType.names
        if name.lower() not in result_cols
    ]
    return df.select(*(col("row")[name].alias(name) for name in row_cols), *result_cols)
