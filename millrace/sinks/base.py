"""The sink interface for consuming a stream's micro-batches."""

from abc import ABC, abstractmethod
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame

from millrace.execution import persisted
from millrace.files import unique_token


@dataclass(frozen=True)
class BatchId:
    """A batch ID that is stable across retries. ``stream`` changes only with a new checkpoint."""

    stream: str
    number: int

    @classmethod
    def one_off(cls) -> "BatchId":
        """Create a unique ID for a non-streaming write, which is never treated as a replay."""
        return cls(unique_token(), 0)

    def __str__(self) -> str:
        return f"{self.stream}-{self.number:08d}"


class Sink(ABC):
    """Consumes the batches of a stream. Processing steps are sinks that write to other sinks."""

    def prepare(self, df: DataFrame) -> None:
        """Validate the schema of the empty ``df`` and create tables before the stream starts."""

    def has(self, batch_id: BatchId) -> bool:
        """Return whether the batch is known to be committed, making a replay a no-op."""
        return False

    @abstractmethod
    def write(self, df: DataFrame, batch_id: BatchId) -> int:
        """Write a batch, which may be a replay, and return the number of rows stored."""

    def close(self) -> None:
        """Release in-memory resources after the stream terminates."""


class Transformed(Sink):
    """Applies a DataFrame transformation to each batch before writing it to the output sink."""

    def __init__(self, transform: Callable[[DataFrame], DataFrame], output: Sink):
        self.transform = transform
        self.output = output

    def prepare(self, df: DataFrame) -> None:
        self.output.prepare(self.transform(df))

    def write(self, df: DataFrame, batch_id: BatchId) -> int:
        return self.output.write(self.transform(df), batch_id)

    def close(self) -> None:
        self.output.close()


class EvaluateOnceSink(Sink):
    """Evaluates each batch of a stateful stream exactly once, regardless of the downstream sink.

    Spark commits state as rows are computed, so even a replayed batch must be fully evaluated.
    """

    def __init__(self, output: Sink):
        self.output = output

    def prepare(self, df: DataFrame) -> None:
        self.output.prepare(df)

    def write(self, df: DataFrame, batch_id: BatchId) -> int:
        with persisted(df):
            df.write.save(format="noop", mode="append")
            return self.output.write(df, batch_id)

    def close(self) -> None:
        self.output.close()


class FanOut(Sink):
    """Writes each batch to multiple sinks sequentially.

    The stream commits the batch only after the last write, so a restart brings all sinks in sync.

    Args:
        cache: Persist the batch to avoid recomputing it. Recommended unless it is read directly
            from Parquet files, which are faster to re-read than to cache.
    """

    def __init__(self, *outputs: Sink, cache: bool = False):
        self.outputs = outputs
        self.cache = cache

    def prepare(self, df: DataFrame) -> None:
        for output in self.outputs:
            output.prepare(df)

    def write(self, df: DataFrame, batch_id: BatchId) -> int:
        with persisted(df, only_if=self.cache):
            return sum(output.write(df, batch_id) for output in self.outputs)

    def close(self) -> None:
        for output in self.outputs:
            output.close()
