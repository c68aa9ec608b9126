"""Strict JSON parsing using Spark's VARIANT type.

Unlike ``from_json``, a variant preserves the distinction between 17, 17.0 and "17".
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    expr,
    is_variant_null,
    lit,
    regexp_replace,
    schema_of_variant,
    struct,
    substring,
    transform,
    transform_values,
    try_element_at,
    try_parse_json,
    try_variant_get,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    IntegralType,
    MapType,
    NumericType,
    StringType,
    StructType,
    TimestampType,
)

from millrace.files import unique_token
from millrace.functions.time import parse_instant

# Spark's parser ignores trailing content after the first value. To detect it, each line is wrapped
# in an array with this sentinel, and is a single value only if the sentinel is the second element.
_NUMBER_SENTINEL = f"seal{unique_token()}"

# Patterns for a number that exceeds decimal precision or double range, and for the text up to it.
_OVERSIZED_NUMBER = r"[\d.]{39}|\d[eE][+-]?\d{3,}+\s*+[,}\]]"
_NUMBER = r"-?\d[\d.eE+-]*+"
_UP_TO_OVERSIZED_NUMBER = rf'\G((?:"(?:[^"\\]++|\\.)*+"|[^"\d-]++|(?!-?[\d.]*?(?:{_OVERSIZED_NUMBER})){_NUMBER})*+)({_NUMBER})'


def parse_line(text: Column) -> Column:
    """Parse a JSON line into a variant for use with ``is_json`` and ``members``."""
    return try_parse_json(concat(lit("["), text, lit(f',{{"{_NUMBER_SENTINEL}":0}}]')))


def is_json(parsed: Column | str) -> Column:
    """Return whether the parsed line contained exactly one JSON value."""
    return try_variant_get(parsed, f"$[1].{_NUMBER_SENTINEL}", "variant").isNotNull()


def members(parsed: Column | str) -> Column:
    """Return the top-level fields as a name-to-variant map, or null for a non-object value."""
    return try_variant_get(parsed, "$[0]", "map<string,variant>")


def exact_members(text: Column) -> Column:
    """Return ``members`` at full precision for the rare line with a number a variant would round.

    Such numbers become sentinel-prefixed strings that ``exact_text`` decodes. Null for other lines.
    """
    escaped_text = regexp_replace(
        text, _UP_TO_OVERSIZED_NUMBER, f'$1"{_NUMBER_SENTINEL}$2"'
    )
    return when(text.rlike(_OVERSIZED_NUMBER), members(parse_line(escaped_text)))


def exact_text(escaped_text: Column, fallback_text: Column) -> Column:
    """Restore the numbers in text from ``exact_members``, falling back to text from ``members``."""
    return coalesce(
        regexp_replace(escaped_text, f'"?{_NUMBER_SENTINEL}([^"]*)"?', "$1"),
        fallback_text,
    )


def _variant_type(value: Column) -> Column:
    """Return the first three letters of the variant's SQL type, which identify its JSON type."""
    return substring(schema_of_variant(value), 1, 3)


def _map_variant_type(value: Column, type_mapping: dict[str, str]) -> Column:
    entries = ", ".join(f"'{text}'" for pair in type_mapping.items() for text in pair)
    return try_element_at(expr(f"map({entries})"), _variant_type(value))


def json_type(value: Column) -> Column:
    """Return the JSON type: 'string', 'number', 'boolean', 'object', 'array' or 'null'."""
    numeric_types = dict.fromkeys(["BIG", "DEC", "DOU"], "number")
    other_types = {
        "STR": "string",
        "BOO": "boolean",
        "OBJ": "object",
        "ARR": "array",
        "VOI": "null",
    }
    return _map_variant_type(value, numeric_types | other_types)


def column_type(value: Column) -> Column:
    """Infer the value's column type. Returns null for a JSON null, which fits any type."""
    numeric_types = {"BIG": "bigint", "DEC": "double", "DOU": "double"}
    other_types = {"STR": "string", "BOO": "boolean", "OBJ": "struct", "ARR": "array"}
    return _map_variant_type(value, numeric_types | other_types)


def common_type(*type_names: str | None) -> str | None:
    """Return the narrowest ``column_type`` compatible with all given types, regardless of order."""
    distinct_types = set(type_names) - {None}
    if len(distinct_types) > 1:
        return "double" if distinct_types == {"bigint", "double"} else "string"
    return next(iter(distinct_types), None)


def has_value(value: Column) -> Column:
    """Return whether the field is present and is not a JSON null."""
    return value.isNotNull() & ~is_variant_null(value)


def read_as(value: Column, data_type: DataType) -> Column:
    """Cast a variant to ``data_type``, returning null on a JSON type mismatch or overflow.

    Numeric types reject quoted numbers and integer types reject fractions. Strings accept anything.
    """
    if isinstance(data_type, StringType):
        return value.try_cast("string")
    if isinstance(data_type, TimestampType):
        return parse_instant(value.try_cast("string"))
    if isinstance(data_type, ArrayType):
        elements = value.try_cast("array<variant>")
        return transform(
            elements, lambda element: read_as(element, data_type.elementType)
        )
    if isinstance(data_type, MapType):
        entries = value.try_cast("map<string,variant>")
        return transform_values(
            entries, lambda _, entry: read_as(entry, data_type.valueType)
        )
    if isinstance(data_type, StructType):
        entries = value.try_cast("map<string,variant>")
        fields = [read_as(entries[f.name], f.dataType).alias(f.name) for f in data_type]
        return when(entries.isNotNull(), struct(*fields))
    if isinstance(data_type, IntegralType):
        allowed_types = ["BIG"]
    elif isinstance(data_type, NumericType):
        allowed_types = ["BIG", "DEC", "DOU"]
    elif isinstance(data_type, BooleanType):
        allowed_types = ["BOO"]
    else:
        allowed_types = ["STR"]
    return when(_variant_type(value).isin(allowed_types), value.try_cast(data_type))
