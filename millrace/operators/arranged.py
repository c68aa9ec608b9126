"""A dimension too large to broadcast, pre-partitioned and sorted for caching and repeated joins."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct

from millrace.execution import (
    get_salt_bucket_count,
    has_small_shuffle_partitions,
    get_shuffle_partitions,
)
from millrace.functions.columns import columns, quoted
from millrace.operators.enrich import PREFIX, check_join_keys, resolve_dimension_names
from millrace.operators.skew import (
    HotKeyCache,
    lookup_join,
    replicate_for_salts,
    with_salt,
)

_SALT_COLUMN = "_held_salt"
_COPY_COLUMN = "_held_copy"


@dataclass(frozen=True)
class ArrangedDimension:
    """A dimension partitioned and sorted by key, so joins shuffle and sort only the record side.

    Attributes:
        packed: The join keys plus the full row as a struct. A cache scan decodes every column of
            every row, whereas the struct is decoded only for matching rows.
        salted: The record side's ``hot_keys``. Their rows are replicated to every partition.
        salts: The number of salt buckets, and so of replicas of each of those rows.
        newly_hot: Record keys that have become hot since the dimension was partitioned.
    """

    packed: DataFrame
    salted: Sequence[int]
    salts: int
    newly_hot: HotKeyCache = field(default_factory=HotKeyCache)

    @classmethod
    def of(
        cls, dimension: DataFrame, keys: Sequence[str], records_hot: Sequence[int] = ()
    ) -> "ArrangedDimension":
        """Partition and sort a dimension by key. Assumes the dimension itself is not skewed."""
        spark = dimension.sparkSession
        key_cols = [f"_key{i}" for i in range(len(keys))]
        n_salts = get_salt_bucket_count(spark)
        packed = dimension.select(*columns(keys), struct("*")).toDF(*key_cols, "_row")
        if records_hot:
            packed = replicate_for_salts(
                packed, key_cols, records_hot, n_salts, _COPY_COLUMN
            )
            key_cols.append(_COPY_COLUMN)
        packed = packed.repartition(
            get_shuffle_partitions(spark), *key_cols
        ).sortWithinPartitions(key_cols)
        return cls(packed, records_hot, n_salts)

    @property
    def rows(self) -> DataFrame:
        """The original dimension rows, without salted replicas."""
        originals = (
            self.packed.filter(col(_COPY_COLUMN) == 0) if self.salted else self.packed
        )
        return originals.select("_row.*")

    def enrich(
        self,
        records: DataFrame,
        on: Mapping[str, str],
        *,
        prefix: str = PREFIX,
        prefix_all: bool = False,
    ) -> DataFrame:
        """Join records to this dimension like ``enrich``. Keys must be in the order given to ``of``.

        Keys that have become hot since partitioning are detected within a few calls, and are then
        spread across partitions at the cost of a second scan.
        """
        dimension = self.rows
        check_join_keys(records, dimension, on)
        output_names = resolve_dimension_names(
            records.columns, dimension.columns, prefix, prefix_all
        )
        left = records
        join_keys = dict(zip(on, self.packed.columns))
        if self.salted:
            left = with_salt(records, list(on), self.salted, self.salts, _SALT_COLUMN)
            join_keys[_SALT_COLUMN] = _COPY_COLUMN
        new_hot_keys = self.newly_hot.of(left, list(join_keys))
        joined = lookup_join(
            left, self.packed, join_keys, left_hot=new_hot_keys, right_in_place=True
        )
        if has_small_shuffle_partitions(records):
            # The join inherits the cache's partitioning, so rebalance to avoid writing small files.
            joined = joined.hint("rebalance")
        dim_exprs = (
            f"_row.{quoted(name)} AS {quoted(alias)}"
            for name, alias in output_names.items()
        )
        return joined.selectExpr(*map(quoted, records.columns), *dim_exprs)
