"""Helpers for column names that come from settings or from the data."""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from millrace.errors import KeyColumnError

ColumnNames = str | Sequence[str]


def as_name_list(names: ColumnNames) -> list[str]:
    """Normalize one or more column names to a list."""
    return [names] if isinstance(names, str) else list(names)


def quoted(name: str) -> str:
    """Quote a top-level column name so that dots are not parsed as nested field access."""
    return "`" + name.replace("`", "``") + "`"


def column(name: str) -> Column:
    """Return the named top-level column, escaping any special characters."""
    return expr(quoted(name))


def columns(names: Iterable[str]) -> list[Column]:
    """Apply ``column`` to each name."""
    return [column(name) for name in names]


def all_not_null(names: Iterable[str]) -> Column:
    """Build a condition that is true when all of the named columns are non-null."""
    return expr(" AND ".join(f"{quoted(name)} IS NOT NULL" for name in names))


def equal_columns(column_pairs: Mapping[str, str], null_safe: bool = False) -> Column:
    """Build an equality condition over all column pairs. Nulls match only if ``null_safe``."""
    operator = "<=>" if null_safe else "="
    return expr(
        " AND ".join(
            f"{quoted(left)} {operator} {quoted(right)}"
            for left, right in column_pairs.items()
        )
    )


def require_keys(df: DataFrame, keys: Iterable[str], label: str) -> None:
    """Raise ``KeyColumnError`` if ``df`` is missing any key column (case-sensitive)."""
    available_cols = df.columns
    missing = [key for key in keys if key not in available_cols]
    if missing:
        raise KeyColumnError(
            f"The {label} has no key column {', '.join(missing)}: it has {available_cols}"
        )
