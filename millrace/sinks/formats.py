"""Append sinks selected by format name."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from millrace.sinks.append_table import AppendTable
from millrace.sinks.base import BatchId, Sink
from millrace.sinks.documents import ConnectorSink
from millrace.sources.tables import FILE_FORMATS


def create_append_sink(
    spark: SparkSession,
    path: str,
    format: str = "parquet",
    options: Mapping[str, str] | None = None,
    merge_schema: bool = False,
) -> Sink:
    """Return an ``AppendTable`` for a Spark file format, or a ``TableFormatSink`` otherwise."""
    if (name := format.lower()) in FILE_FORMATS:
        return AppendTable(
            spark, path, format=name, options=options, merge_schema=merge_schema
        )
    return TableFormatSink(
        format, {"mergeSchema": merge_schema, **(options or {}), "path": path}
    )


class TableFormatSink(ConnectorSink):
    """Appends using a table format's native transactions, so no directory rename is needed.

    The batch ID is passed as the ``txnAppId`` and ``txnVersion`` options. Formats that support
    them write each batch exactly once; with other formats, a replay appends duplicates.
    """

    def __init__(self, format: str, options: Mapping[str, str]):
        super().__init__(format, options, _transaction_options)

    def prepare(self, df: DataFrame) -> None:
        """Create the table, failing before the stream starts if the format is unavailable."""
        df.write.format(self.format).options(**self.options).mode("append").save()


def _transaction_options(batch: BatchId) -> dict[str, object]:
    return {"txnAppId": batch.stream, "txnVersion": batch.number}
