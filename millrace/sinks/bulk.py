"""Bulk table writers. They never overwrite or modify an existing table."""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession

from millrace.errors import SettingsError
from millrace.execution import (
    cluster_for_write,
    get_parallelism,
    observe_row_count,
    repartition_by_even_ranges,
)
from millrace.files import Folder
from millrace.functions.columns import ColumnNames, as_name_list, columns, require_keys
from millrace.functions.keys import bucket_of
from millrace.sources.tables import read_table

TARGET_FILE_BYTES = 128 << 20

# To avoid idle cores, compaction may write files as small as this fraction of the target size.
_MIN_FILE_SIZE_FRACTION = 1 / 16


def create_table(
    df: DataFrame,
    path: str,
    format: str = "parquet",
    options: Mapping[str, str] | None = None,
) -> None:
    """Write a new table, failing if ``path`` already exists."""
    df.write.format(format).options(**(options or {})).mode("errorifexists").save(path)


def write_by_key(
    df: DataFrame,
    path: str,
    keys: ColumnNames = "id",
    buckets: int = 64,
    bucket_column: str = "bucket",
) -> int:
    """Write a new table partitioned by key bucket and return the row count.

    Large buckets are split across tasks, so neither a hot key nor the number of buckets
    limits parallelism.
    """
    keys = as_name_list(keys)
    require_keys(df, keys, "batch")
    bucketed_df = df.select("*", bucket_of(columns(keys), buckets).alias(bucket_column))
    bucketed_df, get_row_count = observe_row_count(
        cluster_for_write(bucketed_df, [bucket_column], buckets)
    )
    bucketed_df.write.partitionBy(bucket_column).parquet(path)
    return get_row_count()


def compact_table(
    spark: SparkSession,
    source_path: str,
    target_path: str,
    *,
    partition_by: Mapping[str, Column] | None = None,
    sort_by: Sequence[str] = (),
    target_file_bytes: int = TARGET_FILE_BYTES,
) -> DataFrame:
    """Compact a Parquet table's small files into a new table and return it.

    Rows are range-partitioned into roughly one range per output file, so a skewed table partition
    is written by many tasks. The source table is not modified.

    Args:
        partition_by: Maps each partition column of the new table to its expression.
        sort_by: Columns to sort by within each partition, which enables data skipping.
    """
    if target_file_bytes <= 0:
        raise SettingsError("target_file_bytes must be positive")
    partition_by = dict(partition_by or {})
    num_full_files = Folder(spark, source_path).size_bytes() / target_file_bytes
    num_files = max(
        num_full_files,
        min(num_full_files / _MIN_FILE_SIZE_FRACTION, get_parallelism(spark)),
        1,
    )
    df = read_table(spark, source_path).withColumns(partition_by)
    sort_cols = columns([*partition_by, *sort_by])
    repartitioned_df = repartition_by_even_ranges(df, sort_cols, math.ceil(num_files))
    if sort_cols:
        repartitioned_df = repartitioned_df.sortWithinPartitions(sort_cols)
    repartitioned_df.write.partitionBy(*partition_by).parquet(target_path)
    return spark.read.schema(df.schema).parquet(target_path)
