"""Batch and streaming readers for path-based tables."""

import re
from collections.abc import Mapping
from urllib.parse import unquote

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, monotonically_increasing_id, struct
from pyspark.sql.types import StructType

from millrace.errors import SchemaError
from millrace.files import Folder, Journal

SCHEMA_FOLDER = "_schema"

# Spark's built-in file formats need an explicit schema to stream. Table formats supply their own.
FILE_FORMATS = {"parquet", "orc", "avro", "json", "csv", "xml", "text"}

# Process a backlog in batches of this size, so that a failure only reprocesses one batch.
MAX_BATCH_BYTES = 256 << 30

# By default, Spark ignores new files modified more than a week before the latest file.
_NO_AGE_LIMIT = "36500d"

APPEND_ORDER = "_appended"


def read_table(
    spark: SparkSession,
    path: str,
    format: str = "parquet",
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Read a full table. An ``AppendTable`` uses its stored schema to avoid merging footers."""
    reader = spark.read.format(format).options(**(options or {}))
    schema = _read_stored_schema(spark, path)
    if schema:
        reader = reader.schema(schema).option("recursiveFileLookup", True)
    return reader.load(path)


def stream_table(
    spark: SparkSession,
    path: str,
    format: str = "parquet",
    options: Mapping[str, str] | None = None,
    schema: StructType | None = None,
) -> DataFrame:
    """Stream an append-only table: its existing rows, followed by those of each new file.

    The stream has the columns of ``schema``, followed by any others found in the existing files.
    ``schema`` is required if the directory is empty.
    """
    reader = spark.readStream.format(format)
    if format not in FILE_FORMATS:
        return reader.options(**(options or {})).load(path)
    if table_schema := _read_stored_schema(spark, path):
        reader = reader.option("recursiveFileLookup", True)
    else:
        try:
            table_schema = read_table(
                spark, path, format, {"mergeSchema": True, **(options or {})}
            ).schema
        except AnalysisException as error:
            if not schema or error.getCondition() != "UNABLE_TO_INFER_SCHEMA":
                raise
    declared = {field.name.lower(): field for field in schema or ()}
    extra_fields = [
        field for field in table_schema or () if field.name.lower() not in declared
    ]
    reader = reader.schema(StructType([*declared.values(), *extra_fields]))
    return reader.options(**file_source_options(options)).load(
        _as_folder_or_glob(spark, path)
    )


def with_file_position(stream_df: DataFrame) -> DataFrame:
    """Add an ``_appended`` struct with the source file's modification time, path and offset."""
    fields = (
        "file_modification_time AS time",
        "file_path AS file",
        "file_block_start AS block",
    )
    return stream_df.withColumn(
        APPEND_ORDER, struct([expr(f"_metadata.{f}") for f in fields])
    )


def with_append_order(batch_df: DataFrame) -> DataFrame:
    """Add an increasing row ID to ``_appended``. Spark can only generate it within a batch."""
    row_id = monotonically_increasing_id()
    return batch_df.withColumn(
        APPEND_ORDER, col(APPEND_ORDER).withField("place", row_id)
    )


def require_all_columns(
    batch_df: DataFrame, path: str, format: str, options: Mapping[str, str] | None
) -> DataFrame:
    """Return the batch unchanged, or raise if its files have columns missing from the stream.

    The batch must come from ``with_file_position``. A running stream would silently ignore new
    columns; failing lets the batch be reprocessed in full after a restart.
    """
    spark = batch_df.sparkSession
    batch_cols = {name.lower() for name in batch_df.columns}
    schema = _read_stored_schema(spark, path)
    if not schema and (
        files := batch_df.select(f"{APPEND_ORDER}.file").distinct().collect()
    ):
        paths = [
            re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", unquote(file)) for (file,) in files
        ]
        schema = spark.read.load(
            paths, format, **{"mergeSchema": True, **(options or {})}
        ).schema
    if new_cols := [
        field.name for field in schema or () if field.name.lower() not in batch_cols
    ]:
        raise SchemaError(
            f"{path} has gained {', '.join(new_cols)}; restart the stream to read them"
        )
    return batch_df


def file_source_options(options: Mapping[str, str] | None) -> dict[str, str]:
    """Return ``options`` with defaults that cap the batch size and disable the file age limit."""
    options = dict(options or {})
    option_names = {name.lower() for name in options}
    if not {"maxfilespertrigger", "maxbytespertrigger"} & option_names:
        options["maxBytesPerTrigger"] = str(MAX_BATCH_BYTES)
    if "maxfileage" not in option_names:
        options["maxFileAge"] = _NO_AGE_LIMIT
    return options


def _read_stored_schema(spark: SparkSession, path: str) -> StructType | None:
    schema_json = Journal(spark, f"{path}/{SCHEMA_FOLDER}").latest()
    return StructType.fromJson(schema_json) if schema_json else None


def _as_folder_or_glob(spark: SparkSession, path: str) -> str:
    """Convert a single-file path, which file streams reject, to a glob matching only that file."""
    parent, _, name = path.rpartition("/")
    return f"{parent or '.'}/{{{name}}}" if Folder(spark, path).is_file() else path
