"""Landing folder audits: file completeness and schema drift."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    expr,
    isnull,
    lit,
    min_by,
    octet_length,
    posexplode_outer,
    sha2,
    struct,
    unhex,
    when,
)

from millrace.functions.json_values import json_type
from millrace.functions.keys import is_blank
from millrace.operators.json_lines import FAULT, LINE, MEMBERS, parse_lines
from millrace.operators.skew import lookup_join
from millrace.session import JSON_SETTINGS, scoped_settings
from millrace.workspace import materialize


def audit_files(files_df: DataFrame, lines_df: DataFrame) -> DataFrame:
    """Reconcile a file listing (``file_id``, ``size_bytes``) with the lines read from those files.

    ``verdict`` is 'unlisted', 'mismatch' (bytes read differ from the listed size), 'empty' or
    'complete'. ``resent_lines`` counts lines that also appear in a file with a smaller id. It is
    computed by subtracting first-seen lines, so a line duplicated across many files is only
    aggregated, never joined. Lines are shuffled as SHA-256 digests.
    """
    file_stats_df = lines_df.groupBy("file_id").agg(
        count("*").alias("line_count"),
        count_if(is_blank(LINE)).alias("blank_lines"),
        F.sum(octet_length(LINE) + 1).alias("bytes_read"),
    )
    new_line_counts_df = (
        lines_df.filter(~is_blank(LINE))
        .groupBy(unhex(sha2(LINE, 256)).alias("text"), "file_id")
        .count()
        .groupBy("text")
        .agg(
            F.min("file_id").alias("file_id"), min_by("count", "file_id").alias("count")
        )
        .groupBy("file_id")
        .agg(F.sum("count").alias("new_lines"))
    )
    audit_status = (
        when(isnull("size_bytes"), "unlisted")
        .when(col("bytes_read") != col("size_bytes"), "mismatch")
        .when(col("line_count") == 0, "empty")
        .otherwise("complete")
    )
    return (
        files_df.select("file_id", "size_bytes")
        .join(
            file_stats_df.join(new_line_counts_df, "file_id", "left"), "file_id", "full"
        )
        .fillna(0, ["line_count", "blank_lines", "bytes_read", "new_lines"])
        .withColumn("resent_lines", expr("line_count - blank_lines - new_lines"))
        .withColumn("verdict", audit_status)
        .drop("new_lines")
    )


def detect_schema_drift(files_df: DataFrame, lines_df: DataFrame) -> DataFrame:
    """Report counts, first and last arrival, and type conflicts per producer, field and JSON type.

    ``line_share`` is relative to the producer's lines that are JSON objects. Nulls are ignored.
    """
    producers_df = files_df.select(col("file_id").alias("_file"), "producer")
    with scoped_settings(lines_df.sparkSession, JSON_SETTINGS):
        counts_df = _count_field_types(
            lookup_join(lines_df, producers_df, {"file_id": "_file"})
        )
        counts_df = materialize(counts_df, "drift").withColumn(
            "_sender", struct("producer")
        )
    totals_df = counts_df.groupBy(col("_sender").alias("_of")).agg(
        F.sum("objects").alias("_objects")
    )
    return lookup_join(
        counts_df.filter("json_type <> 'null'"), totals_df, {"_sender": "_of"}
    ).select(
        "producer",
        "field",
        "json_type",
        "line_count",
        "first_seen",
        "last_seen",
        (col("line_count") / col("_objects")).alias("line_share"),
        (count("*").over(Window.partitionBy("producer", "field")) > 1).alias(
            "conflicting"
        ),
    )


def _count_field_types(lines_df: DataFrame) -> DataFrame:
    parsed_df = parse_lines(lines_df)
    members_df = parsed_df.select(
        "producer",
        "arrived_at",
        isnull(FAULT).alias("is_object"),
        posexplode_outer(MEMBERS).alias("position", "field", "value"),
    )
    # Count each object at its first member, so one parse yields both field counts and totals.
    is_first_member = col("is_object") & (coalesce("position", lit(0)) == 0)
    return members_df.groupBy(
        "producer", "field", json_type(col("value")).alias("json_type")
    ).agg(
        count("*").alias("line_count"),
        F.min("arrived_at").alias("first_seen"),
        F.max("arrived_at").alias("last_seen"),
        count_if(is_first_member).alias("objects"),
    )
