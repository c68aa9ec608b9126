"""An append-only, file-based table with exactly-once batch writes."""

import logging
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from millrace.execution import observe_row_count
from millrace.files import NO_SUCCESS_FILE, Folder, Journal
from millrace.functions.time import EXACT_JSON_TIMES
from millrace.schemas import accept_schema
from millrace.sinks.base import BatchId, Sink
from millrace.sources.tables import SCHEMA_FOLDER, read_table, stream_table

log = logging.getLogger(__name__)

_TEXT_FORMATS = {"json", "csv", "xml"}


class AppendTable(Sink):
    """A table stored as one subdirectory of files per batch, readable by any engine.

    Each batch is staged in a hidden directory and committed by rename, so it is atomic for batch
    and streaming readers. A replayed batch is skipped because its directory already exists.

    Args:
        format: A Spark file format. ``options`` apply to both reads and writes.
        merge_schema: Allow batches to add or omit columns; missing values are read as null.
            Otherwise the initial schema is enforced. Type changes are always rejected.
        split_by: Named expressions that partition the output files. Not part of the table schema.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        *,
        format: str = "parquet",
        options: Mapping[str, str] | None = None,
        merge_schema: bool = False,
        split_by: Mapping[str, Column] | None = None,
    ):
        self.spark = spark
        self.format = format
        self.options = {
            **(EXACT_JSON_TIMES if format in _TEXT_FORMATS else {}),
            **(options or {}),
        }
        self.merge_schema = merge_schema
        self.split_by = dict(split_by or {})
        self._folder = Folder(spark, path)
        self._schemas = Journal(spark, self._folder / SCHEMA_FOLDER)
        self.path = self._folder.path

    @property
    def schema(self) -> StructType | None:
        """The table schema, or None if the table has not been created yet."""
        schema_json = self._schemas.latest()
        return StructType.fromJson(schema_json) if schema_json else None

    def has(self, batch_id: BatchId) -> bool:
        """Return whether the table contains rows from the batch."""
        return self._folder.exists(_folder_name(batch_id))

    def prepare(self, df: DataFrame) -> None:
        """Create the table with the schema of ``df``, or validate and merge that schema."""
        current_schema = self.schema
        allow_evolution = self.merge_schema or current_schema is None
        merged_schema = accept_schema(
            current_schema or StructType(), df.schema, self.path, allow_evolution
        )
        if merged_schema != current_schema:
            try:
                self._schemas.add(merged_schema.jsonValue())
            except FileExistsError:
                log.info("Another writer changed the schema of %s first", self.path)
                self.prepare(df)

    def write(self, df: DataFrame, batch_id: BatchId | None = None) -> int:
        """Append ``df`` unless the batch has already been committed."""
        batch_dir = _folder_name(batch_id or BatchId.one_off())
        if self._folder.exists(batch_dir):
            log.info("Batch %s is in %s already", batch_id, self.path)
            reader = self.spark.read.options(**self.options)
            return reader.load(
                self._folder / batch_dir, self.format, self.schema
            ).count()
        self.prepare(df)
        if self.split_by:
            df = df.withColumns(self.split_by)
        row_count = write_atomically(
            df, self._folder, batch_dir, self.format, list(self.split_by), self.options
        )
        log.info("Appended %d rows to %s", row_count, self.path)
        return row_count

    def read(self) -> DataFrame:
        """Read the current contents of the table."""
        return read_table(self.spark, self.path, self.format, self.options)

    def stream(self, options: Mapping[str, str] | None = None) -> DataFrame:
        """Stream the table's existing rows, followed by all later appends."""
        return stream_table(
            self.spark, self.path, self.format, self.options | dict(options or {})
        )


def write_atomically(
    df: DataFrame,
    folder: Folder,
    subdir: str,
    format: str = "parquet",
    partition_by: Sequence[str] = (),
    options: Mapping[str, str] | None = None,
) -> int:
    """Atomically write ``df`` to a subdirectory unless it is empty. Return the row count."""
    observed_df, get_row_count = observe_row_count(df)
    writer = observed_df.write.partitionBy(*partition_by).options(
        **NO_SUCCESS_FILE, **(options or {})
    )
    with folder.draft() as staging_dir:
        writer.save(folder / staging_dir, format)
        if row_count := get_row_count():
            folder.rename(staging_dir, subdir)
    return row_count


def _folder_name(batch_id: BatchId) -> str:
    return f"append_id={batch_id}"
