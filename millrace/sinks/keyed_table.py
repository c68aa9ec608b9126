"""A Parquet table that supports upserts and deletes by key, used to store document collections."""

import logging
from collections.abc import Callable, Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    expr,
    lit,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    xxhash64,
)
from pyspark.sql.types import StructType

from millrace.errors import KeyColumnError
from millrace.execution import (
    cluster_for_write,
    observe_row_count,
    estimate_size_bytes,
    is_small,
)
from millrace.files import NO_SUCCESS_FILE, Folder, Journal
from millrace.functions.columns import (
    ColumnNames,
    as_name_list,
    column,
    columns,
    equal_columns,
    quoted,
    require_keys,
)
from millrace.functions.keys import bucket_of
from millrace.operators.skew import lookup_join
from millrace.schemas import accept_schema, empty_frame
from millrace.session import IN_FILTER_THRESHOLD_SETTING
from millrace.sinks.base import BatchId, Sink
from millrace.sources.tables import APPEND_ORDER

log = logging.getLogger(__name__)

RowFilter = Callable[[DataFrame], DataFrame]

# Files are sorted by ``_hash``: the bucket ID followed by this many bits of the key's hash.
_HASH_BITS = 48
_PARQUET_OPTIONS = {
    "parquet.page.row.count.limit": "1000",
    "parquet.enable.dictionary#_hash": "false",
}
_RANGE_BYTES = 64 << 20

# Minimum table size, in total and per lookup key, for pushing lookup keys down to the scan.
_MIN_PRUNED_BYTES = 4 << 20
_MIN_BYTES_PER_KEY = 16 << 10
_MAX_PUSHDOWN_IN_FILTERS = 64


@dataclass(frozen=True)
class _Manifest:
    """Metadata for one table version. ``layers`` maps each directory to its size, oldest first.

    ``inserts`` lists the insert-only layers, which share no keys with older layers.
    """

    keys: list[str]
    buckets: int
    schema: dict
    layers: dict[str, int] = field(default_factory=dict)
    progress: dict[str, int] = field(default_factory=dict)
    notes: dict[str, Any] = field(default_factory=dict)
    order_by: list[str] = field(default_factory=list)
    inserts: list[str] = field(default_factory=list)


class KeyedTable(Sink):
    """A merge-on-read Parquet table of base and incremental layers, each hash-partitioned by key.

    A batch of scattered keys touches every partition, so copy-on-write would rewrite the whole
    table. Instead, each batch is written once as a new layer, reads drop superseded rows with an
    anti join, and layers are compacted periodically. A layer becomes visible only when a manifest
    that lists it is committed, so an interrupted write loses no data. Only one writer at a time is
    supported. Null is treated as a regular key value.

    Args:
        buckets: Number of partitions in a new table. Used for lookup pruning, not parallelism.
        max_layers: Maximum number of layers before the newest ones are compacted.
        repeated_keys: Whether keys may be heavily skewed. If set, reads detect and salt hot keys.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: ColumnNames = "id",
        *,
        buckets: int = 8,
        max_layers: int = 16,
        repeated_keys: bool = False,
    ):
        self.spark = spark
        self.keys = as_name_list(keys)
        self.max_layers = max_layers
        self.repeated_keys = repeated_keys
        self._folder = Folder(spark, path)
        self._versions = Journal(spark, self._folder / "_versions")
        self._blank = _Manifest(self.keys, buckets, StructType().jsonValue())
        self._aliases = {key: f"_key{i}" for i, key in enumerate(self.keys)}
        self._aliased_keys = [
            column(key).alias(alias) for key, alias in self._aliases.items()
        ]
        self.path = self._folder.path

    @property
    def notes(self) -> dict[str, Any]:
        """Small metadata values committed with the data, such as a source offset."""
        return self._current().notes

    def has(self, batch: BatchId) -> bool:
        """Return whether the batch is already committed, so that writers can skip replays."""
        return self._current().progress.get(batch.stream, -1) >= batch.number

    def is_blank(self) -> bool:
        """Return whether the table has no layers, without scanning any data."""
        return not self._current().layers

    def read(self) -> DataFrame:
        """Return the current snapshot of the table."""
        return self._visible(lambda df: df)

    def lookup(self, lookup_df: DataFrame) -> DataFrame:
        """Return the rows whose keys appear in ``lookup_df``, filtering before merging layers.

        For a large table, up to about 16,000 keys are pushed down to the scan so that Parquet can
        skip non-matching pages. More keys than that require a full table scan.
        """
        keys_df = lookup_df.select(self._aliased_keys).distinct()
        predicate = self._hash_filter(lookup_df)
        return self._visible(
            lambda df: self._filter_by_keys(df.filter(predicate), keys_df, "left_semi")
        )

    def get(self, *key: object) -> DataFrame:
        """Return the rows for a single key, scanning only its partition."""
        manifest = self._current()

        def filter_by_key(df: DataFrame) -> DataFrame:
            key_literals = [
                lit(value).cast(df.schema[name].dataType)
                for name, value in zip(self.keys, key, strict=True)
            ]
            for name, value in zip(self.keys, key_literals):
                df = df.filter(column(name).eqNullSafe(value))
            return df.filter(
                col("_bucket") == bucket_of(key_literals, manifest.buckets)
            )

        return self._visible(filter_by_key)

    def prepare(self, df: DataFrame) -> None:
        """Create the table, or evolve its schema to include any new columns in ``df``."""
        manifest = self._current()
        evolved_manifest = self._widened(manifest, df)
        if evolved_manifest != manifest:
            self._versions.add(asdict(evolved_manifest))

    def write(
        self,
        df: DataFrame,
        batch: BatchId | None = None,
        *,
        delete_if: Column | None = None,
        order_by: Sequence[str] = (),
    ) -> int:
        """Upsert ``df``, replacing all existing rows for its keys and leaving other keys unchanged.

        Args:
            delete_if: Condition that marks a row as a tombstone, which deletes its key.
            order_by: Ordering columns. An existing row with greater values takes precedence. Rows
                are compared during reads and compaction, so the write needs no lookup. Changing
                the ordering triggers one compaction.
        """
        if len((current := self._current()).layers) > 1 and current.order_by != list(
            order_by
        ):
            self._merge(list(current.layers))
        manifest = replace(self._widened(self._current(), df), order_by=list(order_by))
        if delete_if is not None:
            df = df.withColumn("_deleted", delete_if)
        layer, row_count = self._write_layer(self._with_bucket(manifest, df))
        self._add_layer(manifest, layer, batch)
        return row_count

    def insert(self, df: DataFrame, batch: BatchId | None = None) -> int:
        """Insert rows whose keys the caller guarantees are new, so reads can skip deduplication.

        A replayed batch is upserted, as in ``write``.
        """
        manifest = self._widened(self._current(), df)
        layer, row_count = self._write_layer(self._with_bucket(manifest, df))
        if not (batch and self.has(batch)):
            manifest = replace(manifest, inserts=[*manifest.inserts, *layer])
        self._add_layer(manifest, layer, batch)
        return row_count

    def overwrite(
        self,
        df: DataFrame,
        batch: BatchId | None = None,
        notes: Mapping[str, Any] | None = None,
    ) -> int:
        """Atomically replace the table's data, schema and ``notes``."""
        manifest = self._widened(
            replace(self._current(), schema=self._blank.schema), df
        )
        df = self._with_bucket(manifest, df)
        layer, row_count = self._write_layer(
            df if is_small(df) else _partition_by_hash_range(df, manifest)
        )
        self._commit(replace(manifest, layers=layer, notes=dict(notes or {})), batch)
        return row_count

    def compact(self) -> None:
        """Compact all layers into one, dropping superseded rows and tombstones.

        Afterwards, a late-arriving version that predates a delete will restore the deleted record.
        """
        if layers := list(self._current().layers):
            self._merge(layers, forget_deletions=True)

    def vacuum(self) -> None:
        """Delete layers written by this instance that the table no longer references.

        This also runs before each automatic compaction, so readers have until the compaction after
        next to finish. Layers from earlier runs are never deleted; see ``unused_folders``.
        """
        for name in self._folder.reserved() - set(self._current().layers):
            self._folder.discard(name)

    def unused_folders(self) -> list[str]:
        """Return unreferenced layer paths, which are safe to delete while no writer is running."""
        layer_dirs = {
            name for name in self._folder.names() if name.startswith("_layer=")
        }
        return [
            self._folder / name
            for name in sorted(layer_dirs - set(self._current().layers))
        ]

    def _current(self) -> _Manifest:
        entry = self._versions.latest()
        manifest = _Manifest(**entry) if entry else self._blank
        if manifest.keys != self.keys:
            raise KeyColumnError(
                f"{self.path} is keyed by {manifest.keys}, not by {self.keys}"
            )
        return manifest

    def _widened(self, manifest: _Manifest, df: DataFrame) -> _Manifest:
        require_keys(df, self.keys, "batch")
        schema = accept_schema(
            StructType.fromJson(manifest.schema), df.schema, self.path, True
        )
        return replace(manifest, schema=schema.jsonValue())

    def _add_layer(
        self, manifest: _Manifest, layer: dict[str, int], batch: BatchId | None
    ) -> None:
        self._commit(replace(manifest, layers=manifest.layers | layer), batch)
        if len(manifest.layers) + len(layer) > self.max_layers:
            self.vacuum()
            self._merge(_select_layers_to_merge(manifest.layers | layer))

    def _commit(self, manifest: _Manifest, batch: BatchId | None) -> None:
        batch_progress = {batch.stream: batch.number} if batch else {}
        manifest = replace(
            manifest, inserts=sorted(manifest.layers.keys() & manifest.inserts)
        )
        self._versions.add(
            asdict(replace(manifest, progress=manifest.progress | batch_progress))
        )

    def _with_bucket(self, manifest: _Manifest, df: DataFrame) -> DataFrame:
        df = df.withColumn("_hash", _sort_hash(columns(self.keys), manifest.buckets))
        return df.withColumn("_bucket", expr(f"int(shiftright(_hash, {_HASH_BITS}))"))

    def _hash_filter(self, lookup_df: DataFrame) -> str:
        """Build a predicate on the lookup keys' hashes, as IN lists sized for Parquet pushdown."""
        manifest = self._current()
        if (table_bytes := sum(manifest.layers.values())) < _MIN_PRUNED_BYTES:
            return "true"
        chunk_size = max(
            int(lookup_df.sparkSession.conf.get(IN_FILTER_THRESHOLD_SETTING)), 1
        )
        max_keys = min(
            table_bytes // _MIN_BYTES_PER_KEY, _MAX_PUSHDOWN_IN_FILTERS * chunk_size
        )
        schema = StructType.fromJson(manifest.schema)
        key_cols = [column(name).try_cast(schema[name].dataType) for name in self.keys]
        rows = (
            lookup_df.select(_sort_hash(key_cols, manifest.buckets))
            .distinct()
            .limit(max_keys + 1)
            .collect()
        )
        if len(rows) > max_keys:
            return "true"
        hashes = [f"{value}L" for (value,) in sorted(rows)]
        chunks = (
            ", ".join(hashes[i : i + chunk_size])
            for i in range(0, len(hashes), chunk_size)
        )
        # ``_hash`` is null in files written before the column was introduced.
        return " OR ".join(
            ["_hash IS NULL", *(f"_hash IN ({chunk})" for chunk in chunks)]
        )

    def _write_layer(self, df: DataFrame) -> tuple[dict[str, int], int]:
        """Write a layer without a shuffle. Rows grouped by key are already co-located by bucket."""
        layer_name = self._folder.reserve(f"_layer={self._versions.number + 1:010d}-")
        observed_df, get_row_count = observe_row_count(df)
        writer = observed_df.sortWithinPartitions("_bucket", "_hash").write.partitionBy(
            "_bucket"
        )
        writer.options(**NO_SUCCESS_FILE, **_PARQUET_OPTIONS).parquet(
            self._folder / layer_name
        )
        if row_count := get_row_count():
            return {layer_name: self._folder.size_bytes(layer_name)}, row_count
        self._folder.discard(layer_name)
        return {}, 0

    def _merge(self, layers: list[str], forget_deletions: bool = False) -> None:
        """Compact the newest layers, keeping tombstones while older rows exist or may arrive."""
        manifest = self._current()
        older_layers = {
            name: size for name, size in manifest.layers.items() if name not in layers
        }
        df = self._latest(manifest, layers, lambda df: df)
        if forget_deletions or not (older_layers or manifest.order_by):
            df = df.filter("_deleted IS NOT TRUE")
        new_layer, row_count = self._write_layer(
            _partition_by_hash_range(self._with_bucket(manifest, df), manifest)
        )
        if set(layers) <= set(manifest.inserts):
            manifest = replace(manifest, inserts=[*manifest.inserts, *new_layer])
        self._commit(replace(manifest, layers=older_layers | new_layer), None)
        log.info(
            "Merged %d layers of %s into one of %d rows",
            len(layers),
            self.path,
            row_count,
        )

    def _visible(self, row_filter: RowFilter) -> DataFrame:
        manifest = self._current()
        if manifest is self._blank:
            raise FileNotFoundError(f"There is no keyed table at {self.path}")
        df = self._latest(manifest, list(manifest.layers), row_filter)
        return df.filter("_deleted IS NOT TRUE").drop(
            "_deleted", "_bucket", "_hash", APPEND_ORDER
        )

    def _latest(
        self, manifest: _Manifest, layers: list[str], row_filter: RowFilter
    ) -> DataFrame:
        """Return the latest rows for each key, ranked by ``order_by`` and then by layer.

        Only upserted keys are aggregated.
        """
        df = row_filter(self._scan(manifest, layers))
        if upsert_layers := [
            name for name in layers[1:] if name not in manifest.inserts
        ]:
            sort_key = "bigint(left(_layer, 10))"
            candidates_df = row_filter(self._scan(manifest, upsert_layers))
            if manifest.order_by:
                sort_key = f"struct({', '.join(map(quoted, manifest.order_by))}, {sort_key} AS _age)"
                upserted_keys_df = candidates_df.select(self._aliased_keys).distinct()
                candidates_df = self._filter_by_keys(df, upserted_keys_df, "left_semi")
            latest_df = candidates_df.groupBy(self._aliased_keys).agg(
                expr(f"max({sort_key}) AS _newest")
            )
            df = self._filter_by_keys(
                df, latest_df, "left_anti", f"{sort_key} < _newest"
            )
        return df.drop("_layer")

    def _filter_by_keys(
        self, df: DataFrame, keys: DataFrame, how: str, where: str = "true"
    ) -> DataFrame:
        if self.repeated_keys:
            return lookup_join(
                df, keys, self._aliases, how, where=expr(where), null_safe=True
            )
        return df.join(
            keys, equal_columns(self._aliases, null_safe=True) & expr(where), how
        )

    def _scan(self, manifest: _Manifest, layers: list[str]) -> DataFrame:
        schema = StructType.fromJson(manifest.schema).add("_hash", "long")
        schema = (
            schema.add("_deleted", "boolean")
            .add("_layer", "string")
            .add("_bucket", "integer")
        )
        if not layers:
            return empty_frame(self.spark, schema)
        reader = self.spark.read.schema(schema).option("basePath", self.path)
        return reader.parquet(*(self._folder / name for name in layers))


class InsertOnlySink(Sink):
    """Inserts batches with disjoint keys into a keyed table, e.g. keys that include batch time."""

    def __init__(self, table: KeyedTable):
        self.table = table

    def prepare(self, df: DataFrame) -> None:
        self.table.prepare(df)

    def write(self, df: DataFrame, batch: BatchId) -> int:
        return self.table.insert(df, batch)


def _sort_hash(key_cols: Sequence[Column], buckets: int) -> Column:
    bucket_prefix = shiftleft(bucket_of(key_cols, buckets).cast("bigint"), _HASH_BITS)
    return bucket_prefix + shiftrightunsigned(xxhash64(*key_cols), 64 - _HASH_BITS)


def _partition_by_hash_range(df: DataFrame, manifest: _Manifest) -> DataFrame:
    """Partition a large layer into disjoint hash ranges, so a key lookup reads only one file."""
    bits = min(
        (estimate_size_bytes(df) // (manifest.buckets * _RANGE_BYTES)).bit_length(),
        _HASH_BITS,
    )
    ranged_df = df.withColumn("_range", shiftright("_hash", _HASH_BITS - bits))
    return cluster_for_write(ranged_df, ["_range"], manifest.buckets, ["_hash"]).drop(
        "_range"
    )


def _select_layers_to_merge(layer_sizes: Mapping[str, int]) -> list[str]:
    """Select the oldest layer no larger than all newer layers combined, plus those newer layers.

    Compacting such a layer doubles the size of the layer holding its rows, so a large base is only
    rewritten after an equal volume of new data has been written. At least two layers are selected.
    """
    names = list(layer_sizes)
    newer_bytes = sum(layer_sizes.values())
    for index, name in enumerate(names[:-2]):
        newer_bytes -= layer_sizes[name]
        if layer_sizes[name] <= newer_bytes:
            return names[index:]
    return names[-2:]
