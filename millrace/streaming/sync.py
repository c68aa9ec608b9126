"""Maintain one up-to-date enriched document per key from a record stream and a change stream."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, isnotnull, max_by, struct, when

from millrace.functions.columns import column
from millrace.operators.enrich import PREFIX
from millrace.operators.replica import PROCESSED_AT_COLUMN, stamp
from millrace.operators.versions import ChangeLog
from millrace.sinks.base import EvaluateOnceSink, Sink, Transformed
from millrace.streaming.cache import DimensionCache
from millrace.streaming.enrichment import Enricher
from millrace.streaming.waiting import union_records_and_changes


def track_latest_versions(
    records_df: DataFrame,
    changes_df: DataFrame,
    order_by: Sequence[str],
    change_log: ChangeLog = ChangeLog(),
) -> DataFrame:
    """Track the latest ``record`` and ``change`` per key, for ``create_enriched_upsert_sink``.

    Run in update mode with state on disk. The result is unaffected by duplicates or by how the
    streams interleave. Each batch emits only the keys it touched.
    """

    def get_latest(struct_name: str, order_cols: Sequence[str]) -> Column:
        sort_key = struct(*(col(struct_name)[name] for name in order_cols))
        return max_by(struct_name, when(isnotnull(struct_name), sort_key)).alias(
            struct_name
        )

    key = coalesce(col("record")[change_log.key], col("change")[change_log.key])
    grouped = (
        union_records_and_changes(records_df, changes_df)
        .filter(key.isNotNull())
        .groupBy(key.alias(change_log.key))
    )
    latest_df = grouped.agg(
        get_latest("record", order_by), get_latest("change", change_log.order)
    )
    return stamp(latest_df.filter("record IS NOT NULL"))


def create_enriched_upsert_sink(
    dimension: DimensionCache,
    attributes: Sequence[str],
    collection: Sink,
    change_log: ChangeLog = ChangeLog(),
) -> Sink:
    """Create a sink that upserts each record with its current dimension attributes.

    Attributes come from the key's latest change, or from its dimension row if it has no changes.

    Args:
        dimension: The initial dimension snapshot, with at most one row per key.
    """

    def resolve_attributes(joined_df: DataFrame) -> DataFrame:
        change = col("change")
        is_upsert = change.isNotNull() & ~change[change_log.delete_flag].eqNullSafe(
            True
        )

        def get_current_value(name: str) -> Column:
            return when(change.isNull(), column(PREFIX + name)).when(
                is_upsert, change[name]
            )

        return joined_df.select(
            "record.*",
            get_current_value(change_log.key).isNotNull().alias("matched"),
            *(get_current_value(name).alias(PREFIX + name) for name in attributes),
            change[change_log.position].alias(change_log.position),
            PROCESSED_AT_COLUMN,
        )

    return EvaluateOnceSink(
        Enricher(
            dimension, Transformed(resolve_attributes, collection), prefix_all=True
        )
    )
