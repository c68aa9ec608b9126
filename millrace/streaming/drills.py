"""Fault injection: crash a job between write and commit to verify that it restarts safely."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame

from millrace.sinks.base import BatchId, Sink


class PlannedCrash(RuntimeError):
    """The failure injected by a recovery drill."""


class CrashAfterWrite(Sink):
    """Fails batch ``batch_no`` after ``output`` writes it but before the stream commits it."""

    def __init__(self, output: Sink, batch_no: int):
        self.output = output
        self.batch_no = batch_no

    def prepare(self, df: DataFrame) -> None:
        self.output.prepare(df)

    def write(self, df: DataFrame, batch: BatchId) -> int:
        rows_written = self.output.write(df, batch)
        if batch.number == self.batch_no:
            raise PlannedCrash(
                f"The drill stops the job after writing batch {batch.number}"
            )
        return rows_written

    def close(self) -> None:
        self.output.close()


@contextmanager
def surviving_planned_crash() -> Iterator[None]:
    """Suppress streaming query failures caused by ``PlannedCrash``. Other errors propagate."""
    try:
        yield
    except StreamingQueryException as error:
        if PlannedCrash.__name__ not in str(error):
            raise
