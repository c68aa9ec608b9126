"""Enrichment join: left-join records to the dimension rows with the same key."""

from collections import Counter
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from millrace.errors import KeyColumnError, SchemaError
from millrace.functions.columns import ColumnNames, as_name_list, require_keys
from millrace.operators.skew import lookup_join

PREFIX = "dim_"


def enrich(
    records: DataFrame,
    dimension: DataFrame,
    on: ColumnNames | Mapping[str, str] = "id",
    *,
    prefix: str = PREFIX,
    prefix_all: bool = False,
    records_hot: Sequence[int] | None = None,
    dimension_hot: Sequence[int] | None = None,
) -> DataFrame:
    """Left-join batch or streaming records to a dimension, keeping all columns from both sides.

    Keys must match exactly, and null keys never match. Each record produces one row per matching
    dimension row, or one row with null dimension columns if there is no match.

    Args:
        on: Join keys shared by both sides, or a mapping from record columns to dimension columns.
        prefix: Prefix for dimension columns whose names collide with record columns.
        prefix_all: Whether to prefix every dimension column.
        records_hot: The records' ``hot_keys``, if known. Otherwise detected, except for streams.
        dimension_hot: The dimension's hot keys, if known (e.g. empty when its keys are unique).

    Raises:
        KeyColumnError: A join key is missing, or its type differs between the two sides.
        SchemaError: Column names collide even after prefixing.
    """
    join_keys = (
        dict(on) if isinstance(on, Mapping) else {key: key for key in as_name_list(on)}
    )
    check_join_keys(records, dimension, join_keys)
    output_names = resolve_dimension_names(
        records.columns, dimension.columns, prefix, prefix_all
    )
    return lookup_join(
        records,
        dimension.toDF(*output_names.values()),
        {key: output_names[dim_key] for key, dim_key in join_keys.items()},
        left_hot=records_hot,
        right_hot=dimension_hot,
    )


def check_join_keys(
    records: DataFrame, dimension: DataFrame, join_keys: Mapping[str, str]
) -> None:
    """Raise unless the join keys exist on both sides and have matching types."""
    if not join_keys:
        raise KeyColumnError("A join needs at least one key column")
    require_keys(records, join_keys, "record side")
    require_keys(dimension, join_keys.values(), "dimension")
    for key, dim_key in join_keys.items():
        record_type = records.schema[key].dataType.simpleString()
        dim_type = dimension.schema[dim_key].dataType.simpleString()
        if record_type != dim_type:
            raise KeyColumnError(
                f"Key {key} is {record_type}, but the dimension's {dim_key} is {dim_type}"
            )


def resolve_dimension_names(
    record_columns: Sequence[str],
    dimension_columns: Sequence[str],
    prefix: str,
    prefix_all: bool,
) -> dict[str, str]:
    """Map each dimension column to its output name. Case-insensitive, like Parquet tables."""
    record_names = {name.lower() for name in record_columns}
    output_names = [
        prefix + name if prefix_all or name.lower() in record_names else name
        for name in dimension_columns
    ]
    name_counts = Counter(name.lower() for name in [*record_columns, *output_names])
    collisions = [name for name, count in name_counts.items() if count > 1]
    if collisions:
        raise SchemaError(
            f"Columns collide even with the prefix {prefix!r}: {', '.join(collisions)}"
        )
    return dict(zip(dimension_columns, output_names))
