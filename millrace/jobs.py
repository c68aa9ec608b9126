"""Prebuilt streaming jobs. Each takes paths, starts a query and returns it without blocking."""

from collections.abc import Callable, Mapping, Sequence
from typing import Literal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from millrace.errors import SettingsError, require_settings
from millrace.functions.columns import ColumnNames, as_name_list, column, require_keys
from millrace.operators.enrich import PREFIX
from millrace.operators.json_lines import PARSED_BYTES_PER_TASK
from millrace.operators.replica import stamp
from millrace.sinks.append_table import AppendTable
from millrace.sinks.base import Sink, Transformed
from millrace.sinks.formats import create_append_sink
from millrace.sinks.keyed_table import KeyedTable
from millrace.sources.dimension import StoredDimension
from millrace.sources.json_files import JsonFields, StreamSchema, stream_lines
from millrace.sources.tables import (
    APPEND_ORDER,
    FILE_FORMATS,
    with_append_order,
    read_table,
    require_all_columns,
    stream_table,
    with_file_position,
)
from millrace.streaming.cache import (
    DEFAULT_LIFETIME_SECONDS,
    DimensionCache,
    Expiring,
    RefreshPolicy,
)
from millrace.streaming.enrichment import Enricher
from millrace.streaming.ingestion import JsonDecoder
from millrace.streaming.metrics import (
    MemoryLog,
    ProgressLog,
    MetricsLoggingSink,
    RunRecorder,
)
from millrace.streaming.replication import (
    NewestWins,
    Replicator,
    SoftDeletes,
    StaleFilter,
)
from millrace.streaming.runner import logged_errors, start_stream

REPLICATION_TRIGGER = "1 minute"

# A small batch that is scanned on all cores needs no shuffle before it is parsed.
_PARSE_IN_PLACE = {"min_task_bytes": PARSED_BYTES_PER_TASK}


@logged_errors("start the ingestion")
def start_ingestion(
    spark: SparkSession,
    input_path: str | None = None,
    output: str | Sink | None = None,
    checkpoint_path: str | None = None,
    *,
    fields: JsonFields = JsonFields(),
    output_format: str = "parquet",
    output_options: Mapping[str, str] | None = None,
    quarantine_path: str | None = None,
    schema_path: str | None = None,
    trigger: str | None = None,
    source_options: Mapping[str, str] | None = None,
) -> StreamingQuery:
    """Ingest incoming JSON Lines files into a typed table, adding a ``source_file`` column.

    Args:
        output: A table path or any sink.
        output_format: Any installed table format. It is written with ``output_options``.
        fields: Which fields become columns, and which must match the schema in a valid record.
        quarantine_path: Table for invalid records. Defaults to the output path plus
            ``_quarantine``.
        schema_path: Where the stream's schema is stored. Defaults to a path in the checkpoint.
        trigger: See ``start_stream``.
        source_options: Options for Spark's file source, such as ``maxFilesPerTrigger``.
    """
    quarantine_path = quarantine_path or _side_table_path(output, "quarantine")
    require_settings(
        input_path=input_path,
        output=output,
        checkpoint_path=checkpoint_path,
        quarantine_path=quarantine_path,
    )
    lines_df = stream_lines(spark, input_path, source_options)
    decoder = JsonDecoder(
        StreamSchema(spark, schema_path or f"{checkpoint_path}/schema", fields),
        _as_sink(spark, output, output_format, output_options, fields),
        AppendTable(spark, quarantine_path),
    )
    return start_stream(
        lines_df, decoder, checkpoint_path, trigger=trigger, **_PARSE_IN_PLACE
    )


@logged_errors("start the enrichment")
def start_enrichment(
    spark: SparkSession,
    input_path: str | None = None,
    dimension: str | StoredDimension | None = None,
    output: str | Sink | None = None,
    checkpoint_path: str | None = None,
    *,
    keys: ColumnNames = "id",
    hold: float | RefreshPolicy | None = DEFAULT_LIFETIME_SECONDS,
    budget_bytes: int | Callable[[], int | None] | None = None,
    max_memory_pct: float | None = None,
    memory_log_path: str | None = None,
    fields: JsonFields = JsonFields(),
    output_format: str = "parquet",
    output_options: Mapping[str, str] | None = None,
    quarantine_path: str | None = None,
    schema_path: str | None = None,
    recorder: RunRecorder | None = None,
    trigger: str | None = None,
    source_options: Mapping[str, str] | None = None,
) -> StreamingQuery:
    """Left-join incoming JSON Lines files to a dimension and append the result to a table.

    The output has all columns from both sides, with dimension columns prefixed by ``dim_``. New
    columns are merged into its schema if ``fields`` are always inferred; otherwise schema changes
    are rejected. See ``start_ingestion`` for the arguments not listed here.

    Args:
        dimension: A Parquet table path, or a ``StoredDimension`` for any other source.
        keys: The join keys. Undeclared keys are read with the dimension's types.
        hold: TTL of the cached dimension in seconds, or a ``RefreshPolicy``.
            If None, the dimension is reloaded for every batch.
        budget_bytes: Stored size above which the dimension is not cached.
        max_memory_pct: Cache memory usage, in percent, above which the dimension is not cached.
        memory_log_path: Table for per-batch memory metrics.
        recorder: Where to log the size, duration and cache usage of each batch.
    """
    quarantine_path = quarantine_path or _side_table_path(output, "quarantine")
    require_settings(
        input_path=input_path,
        dimension=dimension,
        output=output,
        checkpoint_path=checkpoint_path,
        quarantine_path=quarantine_path,
    )
    lines_df = stream_lines(spark, input_path, source_options)
    if not isinstance(dimension, StoredDimension):
        dimension = StoredDimension.table(spark, dimension)
    dim_df = dimension.load()
    require_keys(dim_df, as_name_list(keys), "dimension")
    fields = fields.also_declaring(
        StructType([dim_df.schema[key] for key in as_name_list(keys)])
    )
    policy = Expiring(hold) if isinstance(hold, int | float) else hold
    if memory_log_path and max_memory_pct is None:
        max_memory_pct = 100
    limits = {"budget_bytes": budget_bytes, "max_memory_pct": max_memory_pct}
    cache = DimensionCache(dimension, policy, keys, **limits)
    enricher = Enricher(
        cache,
        _as_sink(spark, output, output_format, output_options, fields),
        prefix_all=True,
        recorder=recorder,
        cache_batches=False,
    )
    if memory_log_path:
        enricher = MemoryLog(enricher, cache, AppendTable(spark, memory_log_path))
    decoder = JsonDecoder(
        StreamSchema(spark, schema_path or f"{checkpoint_path}/schema", fields),
        enricher,
        AppendTable(spark, quarantine_path),
        reserved_prefix=PREFIX,
    )
    return start_stream(
        lines_df, decoder, checkpoint_path, trigger=trigger, **_PARSE_IN_PLACE
    )


@logged_errors("start the replication")
def start_replication(
    spark: SparkSession,
    source_path: str | None = None,
    collection: str | Sink | None = None,
    checkpoint_path: str | None = None,
    *,
    keys: ColumnNames = "id",
    order_by: Sequence[str] = (),
    arrives_in_order: bool = False,
    rejects_path: str | None = None,
    on_missing_key: Literal["raise", "skip"] = "raise",
    recorder: RunRecorder | None = None,
    progress_path: str | None = None,
    commit_time: str | None = None,
    trigger: str | None = REPLICATION_TRIGGER,
    source_format: str = "parquet",
    source_schema: StructType | None = None,
    source_options: Mapping[str, str] | None = None,
) -> StreamingQuery:
    """Replicate an append-only table to a keyed collection: existing rows, then new appends.

    Each batch gets a single ``processed_timestamp`` and is upserted in bulk. If columns are added
    to the source, the job fails and picks them up on restart.

    Args:
        collection: The path of a ``KeyedTable``, or any sink that upserts, such as a
            ``ConnectorSink`` for a document database.
        order_by: Columns that determine the latest row per key, regardless of batch boundaries.
            File sources break ties by append order: file time, file name, then row position.
            Table formats expose no append order, so they require this argument.
        arrives_in_order: Whether no batch contains a row older than one in an earlier batch, so
            that rows need not be compared across batches.
        rejects_path: Table for rows with a null key.
        on_missing_key: See ``Replicator``.
        recorder: Where to log the size and duration of each batch.
        progress_path: Table that records progress and the remaining row count for each batch.
        commit_time: Column used to measure progress. Defaults to the file time.
        trigger: See ``start_stream``.
        source_schema: Required only for a plain directory that has no files yet.
    """
    require_settings(
        source_path=source_path, collection=collection, checkpoint_path=checkpoint_path
    )
    is_file_source = source_format in FILE_FORMATS
    if not is_file_source and not order_by:
        raise SettingsError(
            f"A {source_format} source needs order_by to tell a key's last row"
        )
    source_df = stream_table(
        spark, source_path, source_format, source_options, source_schema
    )
    order_cols = [*order_by, APPEND_ORDER] if is_file_source else list(order_by)
    if not isinstance(collection, Sink):
        collection = KeyedTable(spark, collection, keys)
    if arrives_in_order:
        collection = _drop_append_order(collection)
    elif isinstance(collection, KeyedTable | SoftDeletes):
        collection = NewestWins(collection, order_cols)
    else:
        sent_table = KeyedTable(spark, f"{checkpoint_path}/sent", keys)
        collection = StaleFilter(_drop_append_order(collection), sent_table, order_cols)
    rejects = (
        _drop_append_order(AppendTable(spark, rejects_path)) if rejects_path else None
    )
    job = Replicator(
        collection, order_cols, keys, rejects=rejects, on_missing_key=on_missing_key
    )

    def prepare_batch(batch_df: DataFrame) -> DataFrame:
        validated_df = require_all_columns(
            batch_df, source_path, source_format, source_options
        )
        return with_append_order(validated_df)

    def read_full_source() -> DataFrame:
        df = read_table(spark, source_path, source_format, source_options)
        return with_file_position(df) if is_file_source else df

    if is_file_source:
        source_df = with_file_position(source_df)
        job = Transformed(prepare_batch, job)
    if progress_path:
        time_col = column(commit_time) if commit_time else column(APPEND_ORDER)["time"]
        job = ProgressLog(
            job, read_full_source, time_col, AppendTable(spark, progress_path)
        )
    if recorder:
        job = MetricsLoggingSink(job, recorder)
    return start_stream(stamp(source_df), job, checkpoint_path, trigger=trigger)


def _drop_append_order(output: Sink) -> Sink:
    return Transformed(lambda df: df.drop(APPEND_ORDER), output)


def _side_table_path(output: str | Sink | None, suffix: str) -> str | None:
    """Return the default path of a side table, or None for a sink, which has no base path."""
    return None if isinstance(output, Sink) else f"{str(output).rstrip('/')}_{suffix}"


def _as_sink(
    spark: SparkSession,
    output: str | Sink,
    output_format: str,
    options: Mapping[str, str] | None,
    fields: JsonFields,
) -> Sink:
    if isinstance(output, Sink):
        return output
    return create_append_sink(
        spark, output, output_format, options, merge_schema=fields.infer == "always"
    )
