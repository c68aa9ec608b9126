"""Profile the fan-out and key overlap of an enrichment join before running it."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    count_if,
    greatest,
    least,
    lit,
    theta_intersection,
    theta_sketch_agg,
    theta_sketch_estimate,
    when,
    xxhash64,
)

from millrace.functions.columns import column
from millrace.operators.enrich import check_join_keys

# 2^15 entries give a relative standard error of 0.55% and use at most half a megabyte.
THETA_LOG_ENTRIES = 15


def fan_out_profile(
    records: DataFrame, dimension: DataFrame, key: str = "id"
) -> DataFrame:
    """Return each key's row count on both sides, left-join output row count, and ``finding``."""
    check_join_keys(records, dimension, {key: key})
    keys = records.select(column(key), lit(True).alias("_streamed")).unionByName(
        dimension.select(column(key), lit(False).alias("_streamed"))
    )
    counts = keys.groupBy(column(key)).agg(
        count_if("_streamed").alias("stream_rows"),
        count_if(~col("_streamed")).alias("dim_rows"),
    )
    stream_rows = col("stream_rows")
    dim_rows = col("dim_rows")
    is_null = column(key).isNull()
    rows_per_record = when(is_null, 1).otherwise(greatest(dim_rows, lit(1)))
    finding = (
        when(is_null, "null_key")
        .when(stream_rows == 0, "unused")
        .when(dim_rows == 0, "unmatched")
        .when(dim_rows > 1, "multiplied")
        .otherwise("single")
    )
    return counts.withColumns(
        {"output_rows": stream_rows * rows_per_record, "finding": finding}
    )


def sketch_input(key: str) -> Column:
    """Hash non-null keys for distinct-count sketches, which would otherwise skip empty strings."""
    return when(column(key).isNotNull(), xxhash64(column(key)))


def estimate_key_overlap(
    records: DataFrame,
    dimension: DataFrame,
    key: str = "id",
    group_col: str = "producer",
) -> DataFrame:
    """Estimate each group's distinct key count and how many of those keys are in the dimension.

    Each side is scanned once into fixed-size Theta sketches, so no keys are shuffled.
    """
    check_join_keys(records, dimension, {key: key})
    sketch = theta_sketch_agg(sketch_input(key), THETA_LOG_ENTRIES)
    sketches = (
        records.groupBy(column(group_col))
        .agg(sketch.alias("streamed"))
        .withColumn("known", dimension.agg(sketch).scalar())
    )
    stream_count = theta_sketch_estimate("streamed")
    dim_count = theta_sketch_estimate("known")
    overlap_count = theta_sketch_estimate(theta_intersection("streamed", "known"))
    return sketches.select(
        column(group_col),
        stream_count.alias("stream_ids"),
        dim_count.alias("dim_ids"),
        least(overlap_count, stream_count, dim_count).alias("shared_ids"),
    )
