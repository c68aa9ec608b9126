"""Sinks that replicate a stream of row versions into a keyed collection."""

import logging
from collections.abc import Sequence
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    from_json,
    isnotnull,
    lit,
    struct,
    to_json,
    when,
)

from millrace.errors import KeyColumnError, SettingsError
from millrace.execution import persisted, should_cache
from millrace.functions.columns import (
    ColumnNames,
    all_not_null,
    as_name_list,
    column,
    columns,
    require_keys,
)
from millrace.functions.keys import ACCEPTED, validate_document_id
from millrace.functions.time import EXACT_JSON_TIMES
from millrace.operators.keyed import changed_rows, last_per_key
from millrace.operators.replica import PROCESSED_AT_COLUMN, stamp
from millrace.sinks.append_table import AppendTable
from millrace.sinks.base import BatchId, FanOut, Sink, Transformed
from millrace.sinks.keyed_table import KeyedTable
from millrace.workspace import temporary_tables

log = logging.getLogger(__name__)

_POSITION = "source_position"


class Replicator(Sink):
    """Upserts each batch's latest row per key. Later batches overwrite earlier ones.

    Empty batches are skipped. Replaying a batch rewrites the same documents.

    Args:
        collection: A ``KeyedTable``, or any other sink that upserts.
        order_by: Columns that order the rows of each key within a batch.
        rejects: Sink for rows with a null key. If omitted, those rows are dropped.
        on_missing_key: What to do if the source lacks a key column. 'skip' logs a warning and
            skips its batches. The default, 'raise', fails before the stream starts.
    """

    def __init__(
        self,
        collection: Sink,
        order_by: Sequence[str] = (),
        keys: ColumnNames = "id",
        *,
        rejects: Sink | None = None,
        on_missing_key: Literal["raise", "skip"] = "raise",
    ):
        if on_missing_key not in ("raise", "skip"):
            raise SettingsError(f"on_missing_key cannot be {on_missing_key!r}")
        self.collection = collection
        self.order_by = list(order_by)
        self.keys = as_name_list(keys)
        self.rejects = rejects
        self.on_missing_key = on_missing_key

    def prepare(self, df: DataFrame) -> None:
        if self._has_keys(df):
            self.collection.prepare(self._winners(df))
            if self.rejects:
                self.rejects.prepare(df)

    def write(self, df: DataFrame, batch_id: BatchId) -> int:
        if not self._has_keys(df):
            return 0
        if df.isEmpty():
            log.info("Batch %d is empty", batch_id.number)
            return 0
        if self.rejects:
            self.rejects.write(df.filter(~all_not_null(self.keys)), batch_id)
        rows_written = self.collection.write(self._winners(df), batch_id)
        log.info(
            "Batch %d wrote %d rows to the collection", batch_id.number, rows_written
        )
        return rows_written

    def close(self) -> None:
        self.collection.close()
        if self.rejects:
            self.rejects.close()

    def _winners(self, df: DataFrame) -> DataFrame:
        return last_per_key(
            df.filter(all_not_null(self.keys)), self.keys, self.order_by
        )

    def _has_keys(self, df: DataFrame) -> bool:
        try:
            require_keys(df, self.keys, "source")
        except KeyColumnError as error:
            if self.on_missing_key == "raise":
                raise
            log.warning("Nothing is written. %s", error)
            return False
        return True


class SoftDeletes(Sink):
    """A ``Replicator`` target that applies rows matching ``delete_if`` as deletes."""

    def __init__(self, collection: KeyedTable, delete_if: Column):
        self.collection = collection
        self.delete_if = delete_if

    def prepare(self, df: DataFrame) -> None:
        self.collection.prepare(df.filter(self.delete_if))

    def write(
        self, df: DataFrame, batch_id: BatchId, order_by: Sequence[str] = ()
    ) -> int:
        return self.collection.write(
            df, batch_id, delete_if=self.delete_if, order_by=order_by
        )


class NewestWins(Sink):
    """A ``Replicator`` target that ignores upserts and deletes older than the stored version.

    If both use the same ``order_by``, the result is independent of arrival order. Writes do not
    read the collection, so the cost of a batch does not grow with the collection's size.
    """

    def __init__(self, collection: KeyedTable | SoftDeletes, order_by: Sequence[str]):
        self.collection = collection
        self.order_by = list(order_by)

    def prepare(self, df: DataFrame) -> None:
        self.collection.prepare(df)

    def write(self, df: DataFrame, batch_id: BatchId) -> int:
        return self.collection.write(df, batch_id, order_by=self.order_by)


class StaleFilter(Sink):
    """Like ``NewestWins``, for sinks that cannot compare versions, such as an external database.

    Args:
        sent_versions: State table that tracks the last version sent for each key.
    """

    def __init__(
        self, output: Sink, sent_versions: KeyedTable, order_by: Sequence[str]
    ):
        self.output = output
        self.sent = sent_versions
        self._rank = struct(columns(order_by))

    def prepare(self, df: DataFrame) -> None:
        self.output.prepare(df)
        self.sent.prepare(self._versions(df))

    def write(self, df: DataFrame, batch_id: BatchId) -> int:
        is_stale = (self._rank < col("_sent")).eqNullSafe(True)
        with persisted(df):
            joined_df = df.join(self.sent.lookup(df), self.sent.keys, "left")
            with persisted(
                joined_df.filter(~is_stale).select(columns(df.columns))
            ) as fresh_df:
                rows_written = self.output.write(fresh_df, batch_id)
                self.sent.write(self._versions(fresh_df), batch_id)
        return rows_written

    def close(self) -> None:
        self.output.close()

    def _versions(self, df: DataFrame) -> DataFrame:
        return df.select(*columns(self.sent.keys), self._rank.alias("_sent"))


class ChangeFilter(Sink):
    """Logs every row that changes its document, and upserts only the changed documents.

    Args:
        compare_columns: Columns compared to detect a change.
        change_log: Sink for the changed rows, with their ``change_type`` and ``previous`` values.
    """

    def __init__(
        self,
        collection: KeyedTable,
        change_log: Sink,
        order_by: Sequence[str],
        compare_columns: Sequence[str],
    ):
        self.collection = collection
        self.order_by = list(order_by)
        self.content = list(compare_columns)
        # Write the change log first: changes cannot be detected once the batch is upserted.
        self._outputs = FanOut(
            change_log, Transformed(self._documents, collection), cache=True
        )

    def prepare(self, df: DataFrame) -> None:
        self.collection.prepare(df)
        self._outputs.prepare(self._changes(df))

    def write(self, df: DataFrame, batch_id: BatchId) -> int:
        if self.collection.has(batch_id):
            return 0
        with temporary_tables(), persisted(df, only_if=should_cache(df)):
            return self._outputs.write(self._changes(df), batch_id)

    def close(self) -> None:
        self._outputs.close()

    def _changes(self, df: DataFrame) -> DataFrame:
        keys = self.collection.keys
        valid_df = df.filter(all_not_null(keys))
        return changed_rows(
            valid_df,
            self.collection.lookup(valid_df),
            keys,
            self.order_by,
            self.content,
        )

    def _documents(self, changes_df: DataFrame) -> DataFrame:
        df = changes_df.drop("previous", "change_type")
        return last_per_key(df, self.collection.keys, self.order_by)


class BatchAudit(Sink):
    """Appends one audit row per batch, summarizing the changes it will make to a collection.

    Rows are counted as ``rejected`` (null key), ``inserted``, ``replaced``, or ``superseded`` by a
    later row in the batch. The input must have ``PROCESSED_AT_COLUMN``. Empty batches are skipped.

    Args:
        time_column: The column whose minimum is stored as ``first_commit``.
    """

    def __init__(
        self,
        collection: KeyedTable,
        audit_table: AppendTable,
        time_column: str = "committed_at",
    ):
        self.collection = collection
        self.audit = audit_table
        self.time = time_column

    def prepare(self, df: DataFrame) -> None:
        self.collection.prepare(df)
        self.audit.prepare(self._summary(df))

    def write(self, df: DataFrame, batch_id: BatchId) -> int:
        return 0 if df.isEmpty() else self.audit.write(self._summary(df), batch_id)

    def _summary(self, df: DataFrame) -> DataFrame:
        keys = self.collection.keys
        has_key = all_not_null(keys)
        is_stored = isnotnull("_stored")
        stored_df = self.collection.lookup(df).select(
            *columns(keys), lit(True).alias("_stored")
        )
        return (
            df.groupBy(columns(keys))
            .agg(
                F.count("*").alias("_rows"),
                F.min(column(self.time)).alias("_first"),
                F.max(PROCESSED_AT_COLUMN).alias(PROCESSED_AT_COLUMN),
            )
            .join(stored_df, keys, "left")
            .agg(
                F.min("_first").alias("first_commit"),
                F.sum("_rows").alias("input_rows"),
                F.sum(when(has_key, 0).otherwise(col("_rows"))).alias("rejected"),
                count_if(has_key & ~is_stored).alias("inserted"),
                count_if(is_stored).alias("replaced"),
                F.sum(when(has_key, col("_rows") - 1).otherwise(0)).alias("superseded"),
                F.max(PROCESSED_AT_COLUMN).alias(PROCESSED_AT_COLUMN),
            )
        )


def create_audited_replication_sink(
    collection: KeyedTable, audit_table: AppendTable, order_by: Sequence[str]
) -> Sink:
    """Create a sink that replicates each batch and writes a ``BatchAudit`` row for it.

    The input must have ``PROCESSED_AT_COLUMN``. The audit row is written before the collection is
    updated, and is left unchanged on replay.
    """
    replicator = Replicator(collection, order_by, collection.keys)
    return FanOut(BatchAudit(collection, audit_table, order_by[0]), replicator)


def route_by_id(accepted: Sink, rejects: Sink, key: str = "id") -> Sink:
    """Create a sink that routes rows by document id validity. Rejected rows get a ``verdict``."""

    def validate_ids(df: DataFrame) -> DataFrame:
        require_keys(df, [key], "source")
        return df.select("*", validate_document_id(column(key)).alias("verdict"))

    is_accepted = col("verdict") == ACCEPTED
    routes = FanOut(
        Transformed(lambda df: df.filter(~is_accepted), rejects),
        Transformed(lambda df: df.filter(is_accepted).drop("verdict"), accepted),
    )
    return Transformed(validate_ids, routes)


def load_snapshot(
    collection: KeyedTable, snapshot_df: DataFrame, order_by: Sequence[str]
) -> None:
    """Overwrite a collection with a source snapshot and record the snapshot's high-water mark."""
    max_position = F.max(struct(*columns(order_by)))
    position = snapshot_df.agg(to_json(max_position, EXACT_JSON_TIMES)).first()[0]
    valid_df = snapshot_df.filter(all_not_null(collection.keys))
    documents_df = stamp(last_per_key(valid_df, collection.keys, order_by))
    count = collection.overwrite(documents_df, notes={_POSITION: position})
    log.info("Loaded %d documents into %s, up to %s", count, collection.path, position)


def filter_after_snapshot(
    source_df: DataFrame, collection: KeyedTable, order_by: Sequence[str]
) -> DataFrame:
    """Return the source rows after the high-water mark recorded by ``load_snapshot``."""
    position_json = collection.notes.get(_POSITION)
    if position_json is None:
        return source_df
    order_cols = columns(order_by)
    position = from_json(
        lit(position_json), source_df.select(order_cols).schema, EXACT_JSON_TIMES
    )
    # The first predicate is implied by the second, but only the first can be pushed down.
    return source_df.filter(
        (order_cols[0] >= position[order_by[0]]) & (struct(*order_cols) > position)
    )
