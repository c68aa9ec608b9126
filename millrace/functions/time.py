"""UTC timestamp arithmetic with microsecond precision, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    date_from_unix_date,
    lit,
    nullif,
    pmod,
    regexp_extract,
    regexp_replace,
    timestamp_micros,
    unix_micros,
    unix_seconds,
    when,
)

MICROS = 1_000_000
MINUTE = 60
HALF_HOUR = 1800
HOUR = 3600
DAY = 86400

# Spark's default JSON timestamp formats truncate to milliseconds.
EXACT_JSON_TIMES = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "timeZone": "UTC",
}

# ISO-8601 timestamp patterns: the common form, and the general form (basic or extended format but
# not a mix, with optional seconds, fraction and offset).
_COMMON_ISO_PATTERN = r"\A\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(?:\.\d+)?(?:Z|[+-]\d\d:\d\d)\z"
_GENERAL_ISO_PATTERN = (
    r"\A(?=\d{4}-\d\d-\d\d.\d\d:\d\d(?!\d)|\d{8}\D\d{4}(?!:))"
    r"(\d{4})-?(\d\d)-?(\d\d)[T ](\d\d):?(\d\d)(?::?(\d\d)(?:[.,](\d+))?)?"
    r"(Z|[+-]\d\d(?::?\d\d)?)?\z"
)


def plus_seconds(timestamp: Column | str, seconds: int) -> Column:
    """Add the given number of seconds to ``timestamp``."""
    return timestamp_micros(unix_micros(timestamp) + seconds * MICROS)


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the elapsed time from ``start`` to ``end`` in fractional seconds."""
    return (unix_micros(end) - unix_micros(start)) / MICROS


def period_start(timestamp: Column | str, period_seconds: int) -> Column:
    """Round ``timestamp`` down to the start of its UTC period of the given length."""
    micros = unix_micros(timestamp)
    return timestamp_micros(micros - pmod(micros, lit(period_seconds * MICROS)))


def period_end(timestamp: Column | str, period_seconds: int) -> Column:
    """Return the first period boundary strictly after ``timestamp``."""
    return plus_seconds(period_start(timestamp, period_seconds), period_seconds)


def period_ceiling(timestamp: Column | str, period_seconds: int) -> Column:
    """Return the first period boundary at or after ``timestamp``."""
    micros = unix_micros(timestamp)
    return timestamp_micros(micros + pmod(-micros, lit(period_seconds * MICROS)))


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of ``timestamp``."""
    return date_from_unix_date(
        (unix_seconds(period_start(timestamp, DAY)) / DAY).cast("int")
    )


def parse_instant(text: Column) -> Column:
    """Parse an ISO-8601 timestamp, assuming UTC if it has no offset. Returns null if invalid.

    A plain cast would also accept "2025" or "12:30", and would apply the session time zone.
    """

    def extract_group(group: int, default: str) -> Column:
        return coalesce(
            nullif(regexp_extract(text, _GENERAL_ISO_PATTERN, group), lit("")),
            lit(default),
        )

    reformatted = concat(
        regexp_replace(text, _GENERAL_ISO_PATTERN, "$1-$2-$3T$4:$5:"),
        extract_group(6, "00"),
        lit("."),
        extract_group(7, "0"),
        extract_group(8, "Z"),
    )
    normalized = when(text.rlike(_COMMON_ISO_PATTERN), text).when(
        text.rlike(_GENERAL_ISO_PATTERN), reformatted
    )
    return normalized.try_cast("timestamp")
