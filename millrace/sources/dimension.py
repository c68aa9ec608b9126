"""Load dimension tables, and use file metadata to measure their size and detect changes."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from millrace.functions.columns import columns
from millrace.operators.versions import ChangeLog, apply_changes
from millrace.sources.tables import read_table


class ListingFingerprint(NamedTuple):
    """A fingerprint of a table's files that changes when one is added, removed or rewritten."""

    size_bytes: int
    digest: int


@dataclass(frozen=True)
class StoredDimension:
    """A dimension table, defined by its storage paths and a function that loads its current rows.

    Attributes:
        immutable_files: Whether the set of files is append-only. If so, a cached copy can be
            recomputed after executor loss; otherwise it is first saved to the shared directory.
    """

    spark: SparkSession
    paths: Sequence[str]
    load: Callable[[], DataFrame]
    immutable_files: bool = False

    @classmethod
    def table(
        cls,
        spark: SparkSession,
        path: str,
        format: str = "parquet",
        options: Mapping[str, str] | None = None,
        *,
        immutable_files: bool = False,
    ) -> "StoredDimension":
        """Create a dimension from the table at ``path``, in any format the session can read."""
        return cls(
            spark,
            [path],
            lambda: read_table(spark, path, format, options),
            immutable_files,
        )

    @classmethod
    def with_change_log(
        cls,
        spark: SparkSession,
        snapshot_path: str,
        log_path: str,
        log_schema: StructType,
        change_log: ChangeLog = ChangeLog(),
    ) -> "StoredDimension":
        """Create a dimension from a static snapshot and an append-only change log, both Parquet."""
        snapshot_df = read_table(spark, snapshot_path)

        def load() -> DataFrame:
            changes_df = spark.read.schema(log_schema).parquet(
                log_path, recursiveFileLookup=True
            )
            return apply_changes(snapshot_df, changes_df, change_log)

        return cls(spark, [snapshot_path, log_path], load, immutable_files=True)

    def transform(self, func: Callable[[DataFrame], DataFrame]) -> "StoredDimension":
        """Apply a transformation at load time, so that only its result is cached."""
        return replace(self, load=lambda: func(self.load()))

    def select(self, *names: str) -> "StoredDimension":
        """Project the dimension to the given columns."""
        return self.transform(lambda df: df.select(columns(names)))

    def distinct_keys(self, *keys: str) -> "StoredDimension":
        """Project the dimension to its distinct keys, for existence checks."""
        return self.transform(lambda df: df.select(columns(keys)).distinct())

    def listing(self) -> ListingFingerprint:
        """Fingerprint the file paths, sizes and modification times without opening any file."""
        files_df = self.spark.read.load(
            list(self.paths), "binaryFile", recursiveFileLookup=True
        )
        summary_df = files_df.selectExpr(
            "coalesce(sum(length), 0)",
            "coalesce(bit_xor(xxhash64(path, length, modificationTime)), 0)",
        )
        return ListingFingerprint(*summary_df.first())
