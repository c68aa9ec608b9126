"""Parse raw JSON Lines into typed rows without dropping any line or value.

Each line is parsed once into a map of variants, from which columns, error codes and rescued fields
are derived. Expressions are cached because building them takes longer than running a small batch.
"""

from collections.abc import Sequence
from functools import cache
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_except,
    coalesce,
    col,
    concat,
    explode_outer,
    expr,
    isnotnull,
    isnull,
    lit,
    map_filter,
    map_keys,
    size,
    to_json,
    try_element_at,
    when,
)
from pyspark.sql.types import StringType, StructType

from millrace.errors import SchemaError
from millrace.execution import repartition_for_compute
from millrace.functions import json_values as values
from millrace.functions.columns import column, quoted
from millrace.functions.keys import is_blank

LINE = "raw_line"
FAULT = "_fault"
RESCUED = "_rescued"
MEMBERS = "_members"
_EXACT_MEMBERS = "_exact_members"

# Spark sizes tasks for scanning, but parsing costs far more per byte.
PARSED_BYTES_PER_TASK = 256 << 10


def parse_lines(lines_df: DataFrame) -> DataFrame:
    """Parse the ``raw_line`` column for the other functions in this module, skipping blank lines.

    Lines containing exactly one JSON object get a ``_members`` map; all others get a ``_fault`` of
    'malformed' or 'not_object'. Use an outer explode on the members: with an inner explode, the
    optimiser adds a filter that parses each line again.

    If an object has duplicate keys, the last value is kept. This requires ``JSON_SETTINGS``, which
    every stream in this library applies. Without those settings, such a line is malformed.
    """
    is_not_blank, *projections = _build_parse_expressions()
    parsed_df = repartition_for_compute(lines_df, PARSED_BYTES_PER_TASK).filter(
        is_not_blank
    )
    for new_columns in projections:
        parsed_df = parsed_df.select("*", *new_columns)
    return parsed_df.drop("_parsed")


@cache
def _build_parse_expressions() -> tuple[Column, list[Column], list[Column]]:
    line = col(LINE)
    is_json = values.is_json("_parsed")
    error_code = when(~is_json, "malformed").when(isnull(MEMBERS), "not_object")
    return (
        ~is_blank(LINE),
        [
            values.parse_line(line).alias("_parsed"),
            values.exact_members(line).alias(_EXACT_MEMBERS),
        ],
        [
            when(is_json, values.members("_parsed")).alias(MEMBERS),
            error_code.alias(FAULT),
        ],
    )


class FieldReader:
    """Extracts a schema's fields from the ``_members`` map of parsed lines into typed columns.

    Field names are case-sensitive. A type mismatch in a ``strict`` field sets the line's ``_fault``
    to 'bad_<field>'. In any other field, the value is read as null and remains in ``_members``.
    """

    def __init__(self, schema: StructType, strict: Sequence[str] = ()):
        members = col(MEMBERS)
        typed_cols = {}
        is_mismatch = {}
        for name, data_type in ((field.name, field.dataType) for field in schema):
            typed_cols[name] = values.read_as(members[name], data_type)
            if data_type == StringType():
                typed_cols[name] = values.exact_text(
                    col(_EXACT_MEMBERS)[name].try_cast("string"), typed_cols[name]
                )
            else:
                is_mismatch[name] = column(name).isNull() & values.has_value(
                    members[name]
                )
        error_codes = [
            when(is_mismatch[name], f"bad_{name}")
            for name in strict
            if name in is_mismatch
        ]
        mismatched_fields = [
            when(is_mismatch[name], name) for name in is_mismatch if name not in strict
        ]
        unknown_fields = array_except(
            map_keys(members), lit(schema.names).cast("array<string>")
        )
        rescued_fields = concat(
            unknown_fields,
            array_compact(array(*mismatched_fields).cast("array<string>")),
        )
        remaining_members = {
            name: map_filter(name, lambda key, _: array_contains("_left_over", key))
            for name in (MEMBERS, _EXACT_MEMBERS)
        }
        self.schema = schema
        self._steps = (
            typed_cols,
            {FAULT: coalesce(FAULT, *error_codes), "_left_over": rescued_fields},
            remaining_members,
        )

    def read(self, parsed_df: DataFrame) -> DataFrame:
        for step in self._steps:
            parsed_df = parsed_df.withColumns(step)
        return parsed_df.drop("_left_over")


def rescue_members(parsed_df: DataFrame) -> DataFrame:
    """Serialise members that were not extracted into columns to a JSON string in ``_rescued``."""
    return parsed_df.withColumn(RESCUED, _members_as_text()).drop(
        MEMBERS, _EXACT_MEMBERS
    )


@cache
def _members_as_text() -> Column:
    return when(
        size(MEMBERS) > 0, values.exact_text(to_json(_EXACT_MEMBERS), to_json(MEMBERS))
    )


def decode_fields(
    parsed_df: DataFrame, schema: StructType, strict: Sequence[str] = ()
) -> DataFrame:
    """Add a column for each field in ``schema`` and store the remaining members in ``_rescued``."""
    return rescue_members(FieldReader(schema, strict).read(parsed_df))


def promote_rescued(df: DataFrame, fields: StructType) -> DataFrame:
    """Promote fields from the ``_rescued`` column of stored rows to top-level columns.

    A value that does not match its column's type is read as null and remains in ``_rescued``.
    """
    existing_names = {name.lower() for name in df.columns}
    if conflicts := [name for name in fields.names if name.lower() in existing_names]:
        raise SchemaError(f"These fields are columns already: {', '.join(conflicts)}")
    return decode_fields(_parse_rescued(df), fields).drop(FAULT)


class MemberStats(NamedTuple):
    """Statistics for one JSON member and ``column_type``, over either valid or invalid lines.

    ``field`` is None for lines without members, and ``first_seen`` is in microseconds.
    """

    is_bad: bool
    field: str | None
    kind: str | None
    lines: int
    first_seen: int | None


def collect_member_stats(
    parsed_df: DataFrame,
    timestamp_col: str | None = None,
    only: Sequence[str] | None = None,
) -> list[MemberStats]:
    """Collect statistics on the members of parsed lines in a single pass.

    Args:
        timestamp_col: The column whose minimum is returned as ``first_seen``.
        only: The field names to report separately. Defaults to all fields.
    """
    time_expr = (
        f"unix_micros({quoted(timestamp_col)})" if timestamp_col else "bigint(NULL)"
    )
    field = (
        "field" if only is None else when(col("field").isin(list(only)), col("field"))
    )
    stats_df = (
        parsed_df.selectExpr(
            FAULT, f"{time_expr} AS time", f"explode_outer({MEMBERS}) AS (field, value)"
        )
        .groupBy(expr(f"{FAULT} IS NOT NULL"), field, _value_column_type())
        .agg(expr("count(*)"), expr("min(time)"))
    )
    return [MemberStats(*row) for row in stats_df.collect()]


@cache
def _value_column_type() -> Column:
    return values.column_type(col("value"))


def explode_rescued(df: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Return one row per rescued field of a stored table, with its JSON type and value."""
    value = col("_value")
    json_type = col("json_type")
    exact_value = try_element_at(_EXACT_MEMBERS, "field")
    return (
        _parse_rescued(df.filter(isnotnull(RESCUED)))
        .select(
            *passthrough_cols,
            _EXACT_MEMBERS,
            explode_outer(MEMBERS).alias("field", "_value"),
        )
        .withColumn("json_type", values.json_type(value))
        .select(
            *passthrough_cols,
            "field",
            json_type,
            when(json_type.isin("string", "boolean"), value.try_cast("string")).alias(
                "text_value"
            ),
            when(json_type == "number", value.try_cast("double")).alias("number_value"),
            values.exact_text(to_json(exact_value), to_json(value)).alias("raw_json"),
        )
    )


def _parse_rescued(df: DataFrame) -> DataFrame:
    json_text = col(RESCUED)
    members = {
        MEMBERS: values.members(values.parse_line(json_text)),
        _EXACT_MEMBERS: values.exact_members(json_text),
    }
    return df.withColumns(members | {FAULT: lit(None).cast("string")})
