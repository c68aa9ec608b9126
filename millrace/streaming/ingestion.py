"""Sinks that parse raw JSON lines into typed rows and track schema evolution."""

import logging
from collections import Counter
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr
from pyspark.sql.types import StructType

from millrace.execution import persisted
from millrace.operators.json_lines import (
    FAULT,
    LINE,
    FieldReader,
    MemberStats,
    parse_lines,
    rescue_members,
    collect_member_stats,
)
from millrace.sinks.base import BatchId, Sink
from millrace.sources.json_files import StreamSchema

log = logging.getLogger(__name__)


class JsonDecoder(Sink):
    """Forwards the valid lines of each batch as typed rows and quarantines the invalid ones.

    Batches must have a ``raw_line`` column. Other columns, such as the source file, go to both
    outputs. Quarantined lines keep their raw text and get a ``reason``; blank lines are ignored.

    Each batch is parsed, cast and cached once using the current schema. The same pass collects
    statistics on the leftover data to detect new fields, type mismatches and invalid lines.

    A replayed batch already written to both outputs is skipped and reports zero rows written. If
    only the valid rows were written, it is reparsed to quarantine any invalid lines that the failed
    attempt left unwritten.

    Args:
        reserved_prefix: The prefix of columns added downstream. Inferred fields never use it.
    """

    def __init__(
        self,
        schema: StreamSchema,
        output: Sink,
        quarantine: Sink,
        reserved_prefix: str = "_",
    ):
        self.schema = schema
        self.output = output
        self.quarantine = quarantine
        self.reserved_prefix = reserved_prefix
        self._reader: FieldReader | None = None

    def prepare(self, df: DataFrame) -> None:
        typed_df = self._typed(df, self.schema.current())
        self.quarantine.prepare(_select_invalid_lines(typed_df, df.columns))
        # Do not create a fixed-schema table until the schema is inferred from the first batch.
        if not self.schema.awaits_first_batch():
            self.output.prepare(_select_valid_rows(typed_df))

    def write(self, df: DataFrame, batch: BatchId) -> int:
        is_written = self.output.has(batch)
        if is_written and self.quarantine.has(batch):
            log.info("Batch %s is stored already", batch)
            return 0
        schema = self.schema.current()
        with persisted(self._typed(df, schema)) as typed_df, ThreadPoolExecutor(
            1
        ) as pool:
            stats = collect_member_stats(
                typed_df, only=None if self.schema.is_open() else schema.names
            )
            new_fields = self.schema.learn(stats, df.columns, self.reserved_prefix)[
                len(schema) :
            ]
            _log_type_mismatches(stats, schema, batch)

            @inheritable_thread_target(df.sparkSession)
            def quarantine_invalid_lines() -> None:
                if any(stat.is_bad for stat in stats):
                    self.quarantine.write(
                        _select_invalid_lines(typed_df, df.columns), batch
                    )

            quarantine_future = pool.submit(quarantine_invalid_lines)
            evolved_df = (
                FieldReader(new_fields).read(typed_df) if new_fields.names else typed_df
            )
            rows_written = (
                0
                if is_written
                else self.output.write(_select_valid_rows(evolved_df), batch)
            )
            quarantine_future.result()
        return rows_written

    def close(self) -> None:
        self.output.close()
        self.quarantine.close()

    def _typed(self, df: DataFrame, schema: StructType) -> DataFrame:
        if not self._reader or self._reader.schema != schema:
            self._reader = FieldReader(schema, self.schema.fields.strict)
        line_if_invalid = expr(f"if({FAULT} IS NULL, NULL, {LINE})")
        return self._reader.read(parse_lines(df)).withColumn(LINE, line_if_invalid)


class SchemaTracker(Sink):
    """Evolves a stream's schema using the same rules as the jobs, without writing any rows.

    Args:
        seen_at: The name of the arrival time column.
    """

    def __init__(self, schema: StreamSchema, seen_at: str):
        self.schema = schema
        self.seen_at = seen_at

    def write(self, df: DataFrame, batch: BatchId) -> int:
        self.schema.extend(parse_lines(df), seen_at=self.seen_at)
        return 0


def _select_valid_rows(typed_df: DataFrame) -> DataFrame:
    return rescue_members(typed_df.filter(f"{FAULT} IS NULL")).drop(FAULT, LINE)


def _select_invalid_lines(typed_df: DataFrame, input_cols: list[str]) -> DataFrame:
    return typed_df.filter(f"{FAULT} IS NOT NULL").select(
        *input_cols, col(FAULT).alias("reason")
    )


def _log_type_mismatches(
    stats: Sequence[MemberStats], schema: StructType, batch: BatchId
) -> None:
    mismatch_counts = Counter()
    for stat in stats:
        if stat.field in schema.names and not stat.is_bad:
            mismatch_counts[schema[stat.field].simpleString()] += stat.lines
    for column, count in mismatch_counts.items():
        log.warning(
            "Batch %d rescued %d values that do not fit %s", batch.number, count, column
        )
