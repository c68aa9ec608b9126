"""Column expressions for join keys and document keys."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    btrim,
    collate,
    java_method,
    length,
    lit,
    lower,
    octet_length,
    pmod,
    when,
    xxhash64,
)

from millrace.functions.columns import columns

ACCEPTED = "accepted"

# Document stores restrict IDs because they become part of a URL.
MAX_ID_LENGTH = 255
FORBIDDEN_IN_ID = r"[/\\?#]"


def is_blank(text: Column | str) -> Column:
    """Return whether the string is empty or contains only spaces and tabs."""
    return btrim(text, lit(" \t")) == ""


def validate_document_id(key: Column) -> Column:
    """Return 'accepted' for a valid document ID, otherwise the first rejection reason."""
    doc_id = key.cast("string")
    return (
        when(doc_id.isNull(), "null_id")
        .when(is_blank(doc_id), "blank_id")
        .when(length(doc_id) > MAX_ID_LENGTH, "too_long")
        .when(doc_id.rlike(FORBIDDEN_IN_ID), "bad_character")
        .otherwise(ACCEPTED)
    )


def key_hash(keys: Sequence[str]) -> Column:
    """Return a 64-bit hash of the key columns. The result is never null."""
    return xxhash64(*columns(keys))


def bucket_of(key_cols: Sequence[Column], num_buckets: int) -> Column:
    """Return a bucket ID that depends only on the key values.

    Uses the same hash as Spark's shuffle. If ``num_buckets`` divides the number of shuffle
    partitions, each partition of a DataFrame grouped by the key maps to a single bucket.
    """
    return pmod(F.hash(*key_cols), lit(num_buckets))


def normalized_key(key: Column | str) -> Column:
    """Trim, lowercase and NFC-normalize the key, returning null if it is empty.

    The UNICODE collation makes ``lower`` independent of the JVM's locale. Spark has no Unicode
    normalization function, so non-ASCII keys are normalized with its bundled ICU library.
    """
    trimmed = btrim(key, lit(" \t\r\n"))
    lowercased = lower(collate(trimmed, "UNICODE")).cast("string collate UTF8_BINARY")
    normalized = java_method(
        lit("com.ibm.icu.text.Normalizer"), lit("compose"), lowercased, lit(False)
    )
    return when(octet_length(trimmed) > length(trimmed), normalized).when(
        trimmed != "", lower(trimmed)
    )
