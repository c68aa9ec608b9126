"""Replication health checks for a document collection and its source table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    concat_ws,
    count,
    current_timestamp,
    desc,
    isnotnull,
    isnull,
    lit,
    row_number,
    struct,
    unix_micros,
    when,
)

from millrace.functions.columns import (
    ColumnNames,
    all_not_null,
    as_name_list,
    column,
    columns,
)
from millrace.functions.time import MICROS, MINUTE, period_start
from millrace.operators.keyed import last_per_key
from millrace.operators.skew import lookup_join

PROCESSED_AT_COLUMN = "processed_timestamp"


def stamp(rows: DataFrame) -> DataFrame:
    """Set ``processed_timestamp``. In a stream, it is constant per batch and stable on replay."""
    return rows.withColumn(PROCESSED_AT_COLUMN, current_timestamp())


def reconcile(
    source_df: DataFrame,
    documents_df: DataFrame,
    keys: ColumnNames,
    order_by: Sequence[str],
    content_cols: Sequence[str],
) -> DataFrame:
    """Return keys whose document is 'missing', 'extra' or 'different' from the latest source row.

    ``differing`` lists the mismatched content columns of a 'different' document, and ``expected``
    holds the content from the source.
    """
    keys = as_name_list(keys)
    content = struct(*columns(content_cols))
    version_cols = columns([*keys, *order_by])
    versions_df = source_df.filter(all_not_null(keys)).select(
        *version_cols, content.alias("_new")
    )
    expected, actual = col("_new"), col("_old")
    mismatched_cols = (
        when(~expected[name].eqNullSafe(actual[name]), name) for name in content_cols
    )
    mismatch_type = (
        when(actual.isNull(), "missing")
        .when(expected.isNull(), "extra")
        .otherwise("different")
    )
    return (
        last_per_key(versions_df, keys, order_by)
        .join(documents_df.select(*columns(keys), content.alias("_old")), keys, "full")
        .filter(~expected.eqNullSafe(actual))
        .select(
            *version_cols,
            mismatch_type.alias("problem"),
            when(mismatch_type == "different", concat_ws(",", *mismatched_cols)).alias(
                "differing"
            ),
            expected.alias("expected"),
        )
    )


def compute_backlog(
    source_df: DataFrame,
    documents_df: DataFrame,
    key: str = "id",
    timestamp_col: str = "committed_at",
) -> DataFrame:
    """Count the source rows committed after each key's document was last processed.

    ``lag_seconds`` is the time from the oldest pending row to the latest commit in the source.
    """
    commits_df = source_df.filter(column(key).isNotNull()).select(
        columns([key, timestamp_col])
    )
    processed_df = documents_df.select(
        column(key).alias("_stored"), col(PROCESSED_AT_COLUMN).alias("_stamp")
    )
    latest_commit_time = source_df.agg(F.max(column(timestamp_col))).scalar()
    lag_micros = unix_micros(latest_commit_time) - unix_micros("oldest_pending")
    return (
        lookup_join(commits_df, processed_df, {key: "_stored"})
        .filter(isnull("_stamp") | (col("_stamp") < column(timestamp_col)))
        .groupBy(column(key), isnotnull("_stored").alias("has_document"))
        .agg(
            count("*").alias("pending_rows"),
            F.min(column(timestamp_col)).alias("oldest_pending"),
        )
        .select(
            column(key),
            "pending_rows",
            "oldest_pending",
            call_function("div", lag_micros, lit(MICROS)).alias("lag_seconds"),
            "has_document",
        )
    )


def get_top_keys_by_writes(
    source_df: DataFrame,
    top_n: int = 100,
    key: str = "id",
    timestamp_col: str = "committed_at",
) -> DataFrame:
    """Return the ``top_n`` keys ranked by peak writes per minute, then by total writes."""
    writes_df = source_df.filter(column(key).isNotNull())
    minute = period_start(column(timestamp_col), MINUTE).alias("minute")
    minute_counts_df = writes_df.groupBy(column(key), minute).count()
    peak_sort_key = struct(-col("count"), "minute")
    peaks_df = minute_counts_df.groupBy(column(key)).agg(
        F.max("count").alias("peak_writes"),
        F.min(peak_sort_key)["minute"].alias("peak_minute"),
        F.sum("count").alias("writes"),
    )
    sort_cols = [desc("peak_writes"), desc("writes"), column(key)]
    return (
        peaks_df.orderBy(sort_cols)
        .limit(top_n)
        .select(
            column(key),
            row_number().over(Window.orderBy(sort_cols)).alias("place"),
            "peak_writes",
            "peak_minute",
            "writes",
            (col("writes") / writes_df.agg(count("*")).scalar()).alias("write_share"),
        )
    )
