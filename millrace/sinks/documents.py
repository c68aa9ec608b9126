"""Sinks that write rows as documents, either to JSON Lines files or through a Spark connector."""

import logging
from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import from_json, struct, to_json
from pyspark.sql.types import StructType

from millrace.errors import SettingsError, require_settings
from millrace.execution import observe_row_count
from millrace.files import Folder
from millrace.functions.columns import column, require_keys
from millrace.functions.time import EXACT_JSON_TIMES
from millrace.sinks.append_table import write_atomically
from millrace.sinks.base import BatchId, Sink

log = logging.getLogger(__name__)


def to_documents(df: DataFrame, key: str = "id") -> DataFrame:
    """Serialize each row to single-line JSON in a ``doc`` column, casting the key to string."""
    require_keys(df, [key], "batch")
    keyed_df = df.withColumn(key, column(key).cast("string"))
    return keyed_df.select(to_json(struct("*"), EXACT_JSON_TIMES).alias("doc"))


class DocumentFolder(Sink):
    """Writes JSON Lines under ``root/database/collection`` for a document store's bulk import."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        database: str,
        collection: str,
        key: str = "id",
    ):
        require_settings(root=root, database=database, collection=collection)
        for name in (database, collection):
            if "/" in name or name.startswith((".", "_")):
                raise SettingsError(
                    f"{name!r} cannot be the name of a database or collection"
                )
        self.spark = spark
        self.key = key
        self._folder = Folder(spark, f"{root}/{database}/{collection}")
        self.path = self._folder.path

    def prepare(self, df: DataFrame) -> None:
        require_keys(df, [self.key], "batch")
        self._folder.create()

    def write(self, df: DataFrame, batch: BatchId | None = None) -> int:
        """Write the batch to its own subdirectory, skipping batches that were already written."""
        batch_dir = str(batch or BatchId.one_off())
        if self._folder.exists(batch_dir):
            return self.spark.read.text(self._folder / batch_dir).count()
        row_count = write_atomically(
            to_documents(df, self.key), self._folder, batch_dir, "text"
        )
        log.info("Wrote %d documents to %s", row_count, self.path)
        return row_count

    def read(self, schema: StructType) -> DataFrame:
        """Parse the documents into the columns of ``schema``, keeping the raw JSON in ``doc``."""
        raw_df = self.spark.read.text(self.path, recursiveFileLookup=True).toDF("doc")
        parsed = from_json("doc", schema, EXACT_JSON_TIMES)
        return raw_df.withColumn("_members", parsed).select("_members.*", "doc")


class ConnectorSink(Sink):
    """Writes each batch to a Spark data source, such as a document database connector.

    Delivery is at least once. Configure the connector to upsert by key so that replays are
    idempotent, and add a ``Replicator`` upstream to deduplicate each batch by key.

    Args:
        batch_options: Returns extra write options for a batch. A table format that accepts a
            transaction ID this way can skip replayed batches, giving exactly-once appends.
    """

    def __init__(
        self,
        format: str,
        options: Mapping[str, str],
        batch_options: Callable[[BatchId], Mapping[str, object]] = lambda batch: {},
    ):
        require_settings(**{"format": format, **options})
        self.format = format
        self.options = dict(options)
        self.batch_options = batch_options

    def write(self, df: DataFrame, batch: BatchId | None = None) -> int:
        observed_df, get_row_count = observe_row_count(df)
        options = {**self.options, **self.batch_options(batch or BatchId.one_off())}
        observed_df.write.format(self.format).options(**options).mode("append").save()
        return get_row_count()
