"""Dimension caching across micro-batches, with configurable refresh policies."""

import logging
import time
from abc import ABC, abstractmethod
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager, nullcontext
from dataclasses import dataclass, field, replace
from functools import cache
from typing import NamedTuple

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from millrace.errors import SettingsError
from millrace.execution import (
    MEMORY_PER_STORED_BYTE,
    estimate_size_bytes,
    is_plain_scan,
    is_small,
    is_tiny,
    persist_uncompressed,
)
from millrace.files import Folder, unique_token
from millrace.functions.columns import (
    ColumnNames,
    all_not_null,
    as_name_list,
    require_keys,
)
from millrace.operators.arranged import ArrangedDimension
from millrace.operators.enrich import enrich
from millrace.operators.skew import HotKeyCache, hot_keys
from millrace.session import storage_memory
from millrace.sources.dimension import ListingFingerprint, StoredDimension
from millrace.workspace import new_workspace

log = logging.getLogger(__name__)

DEFAULT_LIFETIME_SECONDS = 3600

_COPY_ID = "_copy_id"


class RefreshPolicy(ABC):
    """Decides before each batch whether the cached dimension must be reloaded."""

    watches_files = False
    lifetime_seconds: float | None = None

    def loaded(self, now: float) -> None:
        """Record the time at which the dimension was loaded."""
        self.checked_at = now

    @abstractmethod
    def is_due(self, now: float, has_changed: Callable[[], bool]) -> bool:
        """Return whether a refresh is due.

        ``has_changed`` lists the table's files and requires ``watches_files`` to be set.
        """


class Pinned(RefreshPolicy):
    """Loads the dimension once and never refreshes it."""

    def is_due(self, now: float, has_changed: Callable[[], bool]) -> bool:
        return False


class Expiring(RefreshPolicy):
    """Reloads when the cache is strictly older than its TTL. Cache hits do not extend the TTL."""

    def __init__(self, lifetime_seconds: float = DEFAULT_LIFETIME_SECONDS):
        if lifetime_seconds < 0:
            raise SettingsError("A lifetime cannot be negative")
        self.lifetime_seconds = lifetime_seconds

    def is_due(self, now: float, has_changed: Callable[[], bool]) -> bool:
        return now - self.checked_at > self.lifetime_seconds


class OnChange(RefreshPolicy):
    """Reloads whenever the table's files have changed since the last load."""

    watches_files = True

    def is_due(self, now: float, has_changed: Callable[[], bool]) -> bool:
        return has_changed()


class Adaptive(Expiring):
    """Checks the table's files each time the TTL expires and adjusts the TTL accordingly.

    If the files changed, the table is reloaded and the TTL is halved. Otherwise the cache is kept
    and the TTL is doubled. Staleness is therefore bounded by the current TTL.
    """

    watches_files = True

    def __init__(
        self,
        lifetime_seconds: float = DEFAULT_LIFETIME_SECONDS,
        shortest: float = 225,
        longest: float = 14400,
    ):
        if not 0 < shortest <= lifetime_seconds <= longest:
            raise SettingsError(
                "Lifetimes must satisfy 0 < shortest <= lifetime <= longest"
            )
        super().__init__(lifetime_seconds)
        self.shortest = shortest
        self.longest = longest

    def is_due(self, now: float, has_changed: Callable[[], bool]) -> bool:
        if not super().is_due(now, has_changed):
            return False
        changed = has_changed()
        target_ttl = self.lifetime_seconds / 2 if changed else self.lifetime_seconds * 2
        self.lifetime_seconds = min(max(target_ttl, self.shortest), self.longest)
        self.checked_at = now
        return changed


def memory_budget(spark: SparkSession, fraction: float = 0.5) -> Callable[[], int]:
    """Return a ``budget_bytes`` callable based on a fraction of current cluster storage memory.

    The budget shrinks when executors are lost and grows when they return.
    """
    return lambda: int(
        fraction * storage_memory(spark).total_bytes / MEMORY_PER_STORED_BYTE
    )


class MemoryReading(NamedTuple):
    """Overall storage memory usage and the cached dimension's size, measured before a batch."""

    now: float
    memory_pct: float
    held_bytes: int


@dataclass(frozen=True)
class Snapshot:
    """The version of a dimension that a single batch is joined to.

    Attributes:
        now: The time at which the batch requested the snapshot.
        loaded_at: The time at which the dimension was read from storage.
        hit: Whether the dimension was already cached by an earlier batch.
        hot_keys: The keys that account for a large fraction of the dimension's rows.
        arranged: The partitioned and sorted dimension, cached when it is too large to broadcast.
        records_hot: The stream-side hot keys, used when the join shuffles both sides.
    """

    rows: DataFrame
    now: float
    loaded_at: float
    hit: bool = False
    hot_keys: Sequence[int] = ()
    arranged: ArrangedDimension | None = None
    records_hot: HotKeyCache = field(default_factory=HotKeyCache)

    def samples_records(self) -> bool:
        """Return whether the next join may rescan the batch to detect or isolate hot keys."""
        if self.arranged:
            return self.arranged.newly_hot.is_due
        return not is_small(self.rows) and (
            self.records_hot.is_due or bool(self.hot_keys)
        )

    def enrich(
        self, df: DataFrame, on: Mapping[str, str], **prefix_options: object
    ) -> DataFrame:
        """Left-join ``df`` to the dimension. See ``enrich`` for ``prefix`` and ``prefix_all``."""
        if self.arranged:
            return self.arranged.enrich(df, on, **prefix_options)
        require_keys(df, on, "record side")
        skewed_keys = (
            None if is_small(self.rows) else self.records_hot.of(df, list(on), is_tiny)
        )
        return enrich(
            df,
            self.rows,
            on,
            records_hot=skewed_keys,
            dimension_hot=self.hot_keys,
            **prefix_options,
        )


class DimensionCache:
    """Caches a stored dimension across the batches of a single stream.

    The dimension is persisted to executor memory and disk. If it is too large to broadcast, it is
    cached partitioned and sorted by join key, so only the stream side is shuffled in each batch.

    Args:
        policy: The refresh policy. None disables caching, so every batch reads the stored table.
        budget_bytes: The maximum stored table size to cache, or a callable returning the current
            limit. Checked on every batch; None means unlimited.
        max_memory_pct: Caching is suspended while cluster storage memory usage, by this job or any
            other, exceeds this percentage. It resumes once the dimension fits within the limit.
        clock: Returns the current time in seconds.

    Attributes:
        reading: The memory reading for the latest batch, if ``max_memory_pct`` is set.
    """

    def __init__(
        self,
        source: StoredDimension,
        policy: RefreshPolicy | None,
        keys: ColumnNames = "id",
        *,
        budget_bytes: int | Callable[[], int | None] | None = None,
        max_memory_pct: float | None = None,
        clock: Callable[[], float] = time.time,
    ):
        if max_memory_pct is not None and not 0 <= max_memory_pct <= 100:
            raise SettingsError("max_memory_pct must lie between 0 and 100")
        self.source = source
        self.policy = policy
        self.keys = as_name_list(keys)
        self.budget_bytes = (
            budget_bytes if callable(budget_bytes) else lambda: budget_bytes
        )
        self.max_memory_pct = max_memory_pct
        self.clock = clock
        self.reading: MemoryReading | None = None
        self._evicted_bytes: int | None = None
        self._held: Snapshot | None = None
        self._held_listing: ListingFingerprint | None = None
        self._cached: DataFrame | None = None
        self._saved: Folder | None = None
        self._over_budget = False
        self._hot_keys: list[int] = []
        self._sampled_at = float("-inf")
        self._sampled_files: set[str] = set()
        self._records_hot = HotKeyCache()

    @property
    def is_holding(self) -> bool:
        return self._held is not None

    def snapshot(
        self, get_hot_keys: Callable[[], Sequence[int]] | None = None
    ) -> Snapshot:
        """Return the dimension snapshot for a batch starting now.

        Args:
            get_hot_keys: Computes the batch's ``hot_keys``, used to lay out a large dimension.
        """
        now = self.clock()
        get_listing = cache(self.source.listing)
        if (
            self._lacks_memory(now)
            or self.policy is None
            or self._exceeds_budget(get_listing)
        ):
            self.release()
            return self._read_through(now)
        if self._held and not self.policy.is_due(
            now, lambda: get_listing() != self._held_listing
        ):
            return replace(self._held, now=now, hit=True)
        self.release()
        # List files before reading so a concurrent change triggers a reload and is not missed.
        self._held_listing = get_listing() if self.policy.watches_files else None
        self._held = self._hold(now, get_hot_keys)
        self._records_hot = HotKeyCache()
        self.policy.loaded(now)
        return self._held

    def release(self) -> None:
        """Evict the cached dimension, if any, and delete its temporary files."""
        if self._cached is not None:
            self._cached.unpersist()
        if self._saved:
            for name in self._saved.reserved():
                self._saved.discard(name)
        self._held = self._cached = None

    def _lacks_memory(self, now: float) -> bool:
        if self.max_memory_pct is None:
            return False
        memory = storage_memory(self.source.spark)
        cached_bytes = (
            0 if self._cached is None else estimate_size_bytes(self._cached.select("*"))
        )
        self.reading = MemoryReading(now, memory.used_pct, cached_bytes)
        # Include the evicted dimension's size to avoid reloading it only to evict it again.
        required_pct = 100 * (self._evicted_bytes or 0) / memory.total_bytes
        if memory.used_pct + required_pct <= self.max_memory_pct:
            self._evicted_bytes = None
        elif self._evicted_bytes is None:
            self._evicted_bytes = cached_bytes
            log.warning(
                "Falling back to uncached reads: %.3g%% of cache memory is in use, above %g%%",
                memory.used_pct,
                self.max_memory_pct,
            )
        return self._evicted_bytes is not None

    def _exceeds_budget(self, get_listing: Callable[[], ListingFingerprint]) -> bool:
        budget = self.budget_bytes()
        over_budget = budget is not None and get_listing().size_bytes > budget
        if over_budget and not self._over_budget:
            log.warning(
                "Falling back to uncached reads: %s takes %d bytes, but the budget is %d",
                ", ".join(self.source.paths),
                get_listing().size_bytes,
                budget,
            )
        self._over_budget = over_budget
        return over_budget

    def _read_through(self, now: float) -> Snapshot:
        """Read the dimension uncached. Hot keys change slowly, so resample only periodically."""
        df = self.source.load()
        if now - self._sampled_at > DEFAULT_LIFETIME_SECONDS:
            self._sample(df.filter(all_not_null(self.keys)), self._fixed_files(df))
            self._sampled_at = now
        return Snapshot(
            df, now, now, hot_keys=self._hot_keys, records_hot=self._records_hot
        )

    def _hold(
        self, now: float, get_hot_keys: Callable[[], Sequence[int]] | None
    ) -> Snapshot:
        df = self.source.load()
        require_keys(df, self.keys, "dimension")
        df = df.filter(all_not_null(self.keys))
        if not self.source.immutable_files:
            df = self._save(df)
        # Files are compressed, so only the cached size shows whether the table can be broadcast.
        if is_small(df) and is_small(cached_df := self._cache(df)):
            return Snapshot(cached_df, now, now)
        files = self._fixed_files(df)
        with (
            nullcontext(df) if self._has_sampled(files) else _materialize_on_disk(df)
        ) as dim_df:
            self._sample(dim_df, files)
            if self._hot_keys:
                return Snapshot(self._cache(dim_df), now, now, hot_keys=self._hot_keys)
            arranged = ArrangedDimension.of(
                dim_df, self.keys, get_hot_keys() if get_hot_keys else ()
            )
            arranged = replace(arranged, packed=self._cache(arranged.packed))
        if get_hot_keys:
            # The layout was built from this batch's hot keys, so there are no new ones to detect.
            arranged.newly_hot.remember([])
        return Snapshot(arranged.rows, now, now, arranged=arranged)

    def _fixed_files(self, df: DataFrame) -> set[str]:
        """Return the input files of ``df`` if they are immutable, otherwise an empty set."""
        return set(df.inputFiles()) if self.source.immutable_files else set()

    def _has_sampled(self, files: set[str]) -> bool:
        return bool(files) and files == self._sampled_files

    def _sample(self, df: DataFrame, files: set[str]) -> None:
        """Detect the dimension's hot keys, unless the same files were already sampled."""
        if not self._has_sampled(files):
            self._hot_keys, self._sampled_files = hot_keys(df, self.keys), files

    def _cache(self, df: DataFrame) -> DataFrame:
        """Persist and materialize ``df``, replacing any previously cached DataFrame."""
        if self._cached is not None:
            self._cached.unpersist()
        self._cached = persist_uncompressed(_with_copy_id(df))
        log.info(
            "Holding %d rows of %s", self._cached.count(), ", ".join(self.source.paths)
        )
        return self._cached.drop(_COPY_ID)

    def _save(self, df: DataFrame) -> DataFrame:
        spark = self.source.spark
        self._saved = self._saved or Folder(spark, new_workspace(spark, "dimension"))
        path = self._saved / self._saved.reserve("copy-")
        df.write.parquet(path)
        return spark.read.schema(df.schema).parquet(path)


@contextmanager
def _materialize_on_disk(df: DataFrame) -> Iterator[DataFrame]:
    """Yield a DataFrame that can be rescanned within the block without repeating its shuffles.

    It is persisted to executor disk only, so it takes no memory from the cache being built.
    """
    if is_small(df) or is_plain_scan(df):
        yield df
        return
    persisted_df = persist_uncompressed(_with_copy_id(df), StorageLevel.DISK_ONLY)
    try:
        # Sample sizes depend on the size in bytes, which Spark only knows after materialization.
        persisted_df.count()
        yield persisted_df.drop(_COPY_ID)
    finally:
        persisted_df.unpersist()


def _with_copy_id(df: DataFrame) -> DataFrame:
    """Add a unique literal column so the query plan differs from other reads of the table.

    Spark reuses cached data for any equivalent plan, even after the files have changed.
    """
    return df.withColumn(_COPY_ID, lit(unique_token()))
