"""Deduplication by key and change detection for keyed documents."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, max_by, min_by, struct, to_json, when

from millrace.functions.columns import ColumnNames, as_name_list, columns, require_keys
from millrace.operators.ordered import with_running_aggregates
from millrace.operators.skew import hot_keys


def last_per_key(
    df: DataFrame,
    keys: ColumnNames,
    order_by: Sequence[str] = (),
    count_as: str | None = None,
) -> DataFrame:
    """Deduplicate by key, keeping the last row by ``order_by``. Nulls sort first.

    Uses an aggregate rather than a window, so a hot key shuffles only one row per task.
    Without ``order_by``, rows are ordered by their JSON text so that replays are deterministic.

    Args:
        count_as: The name of an extra column holding the row count per key.
    """
    return _one_per_key(max_by, df, as_name_list(keys), order_by, count_as)


def first_per_key(
    df: DataFrame, keys: ColumnNames, order_by: Sequence[str] = ()
) -> DataFrame:
    """Deduplicate by key, keeping the first row by ``order_by``. See ``last_per_key``."""
    return _one_per_key(min_by, df, as_name_list(keys), order_by, None)


def _one_per_key(
    agg_func: Callable[[Column, Column], Column],
    df: DataFrame,
    keys: list[str],
    order_by: Sequence[str],
    count_as: str | None,
) -> DataFrame:
    require_keys(df, keys, "input")
    column_names = df.columns
    payload = struct(*columns(name for name in column_names if name not in keys))
    sort_key = struct(*columns(order_by)) if order_by else to_json(payload)
    count_cols = [count_as] if count_as else []
    return (
        df.groupBy(columns(keys))
        .agg(
            agg_func(payload, sort_key).alias("_row"),
            *(count("*").alias(name) for name in count_cols)
        )
        .select("*", "_row.*")
        .select(columns(column_names + count_cols))
    )


def changed_rows(
    incoming_df: DataFrame,
    documents_df: DataFrame,
    keys: ColumnNames,
    order_by: Sequence[str],
    content_cols: Sequence[str],
) -> DataFrame:
    """Return rows whose content differs from the preceding row or stored document for their key.

    Adds ``previous`` (the prior content) and ``change_type`` ('insert' or 'update').
    """
    keys = as_name_list(keys)
    content = struct(*columns(content_cols))
    sort_cols = [col("_incoming"), *columns(order_by)]
    stored_df = documents_df.select(*columns(dict.fromkeys([*keys, *content_cols])))
    versions_df = incoming_df.withColumn("_incoming", lit(True)).unionByName(
        stored_df.withColumn("_incoming", lit(False)), allowMissingColumns=True
    )
    aggregates = {"previous": (F.max, struct(*sort_cols, content.alias("_content")))}
    previous = col("previous")
    return (
        with_running_aggregates(
            versions_df, keys, sort_cols, aggregates, hot=hot_keys(incoming_df, keys)
        )
        .withColumn("previous", previous["_content"])
        .filter(col("_incoming") & ~content.eqNullSafe(previous))
        .withColumn(
            "change_type", when(previous.isNull(), "insert").otherwise("update")
        )
        .drop("_incoming")
    )
