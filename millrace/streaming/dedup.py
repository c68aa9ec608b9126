"""Streaming deduplication of redelivered records, regardless of how late they arrive.

Spark's streaming ``dropDuplicates`` keeps an arbitrary duplicate within a batch. Here the state
store only identifies new keys, and the first record for each is selected within the batch. Each
batch looks up only its own keys.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, current_timestamp, min_by, struct, when

from millrace.functions.columns import ColumnNames, as_name_list, columns
from millrace.sinks.base import EvaluateOnceSink, Sink, Transformed


def with_new_key_markers(stream_df: DataFrame, keys: ColumnNames) -> DataFrame:
    """Add a marker row for each key not seen in an earlier batch.

    The result is the input to ``create_dedup_sink``. Run it in update mode with on-disk state.
    """
    key = struct(columns(as_name_list(keys))).alias("key")
    # Each batch has a distinct timestamp, which is preserved on replay.
    grouped = stream_df.select(key, current_timestamp().alias("batch")).groupBy("key")
    new_keys_df = grouped.agg(
        (F.min("batch") == F.max("batch")).alias("is_new")
    ).filter("is_new")
    records_df = stream_df.select(key, struct("*").alias("delivery"))
    return records_df.unionByName(new_keys_df, allowMissingColumns=True)


def create_dedup_sink(order_by: Sequence[str], output: Sink) -> Sink:
    """Create a sink that forwards the first record of each new key, ordered by ``order_by``."""

    def deduplicate(df: DataFrame) -> DataFrame:
        record = col("delivery")
        sort_key = when(
            record.isNotNull(), struct(*(record[name] for name in order_by))
        )
        first_record = min_by(record, sort_key).alias("delivery")
        per_key_df = df.groupBy("key").agg(
            first_record, F.max("is_new").alias("is_new")
        )
        return per_key_df.filter("is_new").select("delivery.*")

    return Transformed(deduplicate, EvaluateOnceSink(output))
