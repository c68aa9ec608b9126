"""Hot key detection and salted joins for skewed data.

Adaptive query execution splits a skewed join only if both sides come directly from a shuffle. That
excludes a side that was just aggregated by the join key or is cached by it, which is the usual case
here, so hot keys are salted explicitly. No broadcast hints are used: Spark broadcasts a side
only while it is under ``spark.sql.autoBroadcastJoinThreshold``.
"""

from collections.abc import Callable, Mapping, Sequence
from functools import reduce
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    desc,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    when,
)
from pyspark.sql.types import IntegralType, TimestampType

from millrace.execution import (
    estimate_size_bytes,
    fits_broadcast,
    get_salt_bucket_count,
    is_small,
    is_tiny,
    get_shuffle_partitions,
)
from millrace.functions.columns import all_not_null, columns, equal_columns
from millrace.functions.keys import key_hash

# Keys outside the 1,024 most frequent each hold under 0.1% of the rows and are joined unsalted.
MAX_HOT_KEYS = 1024

_SAMPLE_BYTES = 1 << 20
_MIN_SAMPLE_FRACTION = 0.001
_MIN_SAMPLED_ROWS = 8


def hot_keys(
    df: DataFrame, keys: Sequence[str], unless: Callable[[DataFrame], bool] = is_small
) -> list[int]:
    """Return hashes of the keys that would each fill over half of an average shuffle partition.

    Hot keys are estimated from a sample. They affect only partitioning, never the result.

    Args:
        unless: Predicate that skips detection for inputs not worth rebalancing.
    """
    if df.isStreaming or unless(df):
        return []
    fraction = min(
        1.0, max(_MIN_SAMPLE_FRACTION, _SAMPLE_BYTES / max(estimate_size_bytes(df), 1))
    )
    sample_df = df.select(key_hash(keys).alias("key")).sample(fraction, seed=0)
    top_keys_df = (
        sample_df.rollup("key").count().orderBy(desc("count")).limit(MAX_HOT_KEYS + 1)
    )
    counts = dict(top_keys_df.collect())
    rows_per_partition = counts.pop(None, 0) / get_shuffle_partitions(df.sparkSession)
    return [
        key
        for key, count in counts.items()
        if count >= max(rows_per_partition / 2, _MIN_SAMPLED_ROWS)
    ]


class HotKeyCache:
    """Caches a stream's ``hot_keys``.

    Hot keys change slowly, so they are resampled only once per ``refresh_interval`` large batches.
    """

    def __init__(self, refresh_interval: int = 10):
        self.every = refresh_interval
        self._batches_left = 0
        self._hot: list[int] = []

    @property
    def is_due(self) -> bool:
        """Whether the next large batch will be sampled."""
        return self._batches_left == 0

    def remember(self, hot_hashes: list[int]) -> None:
        """Cache the sampled hot key hashes for the next ``self.every`` large batches."""
        self._hot, self._batches_left = hot_hashes, self.every

    def of(
        self,
        df: DataFrame,
        keys: Sequence[str],
        unless: Callable[[DataFrame], bool] = is_small,
    ) -> list[int]:
        """Return a batch's hot keys. Small batches have none and do not count towards a refresh."""
        if df.isStreaming or unless(df):
            return []
        if self.is_due:
            self.remember(hot_keys(df, keys, unless))
        self._batches_left -= 1
        return self._hot


def has_key_in(keys: Sequence[str], hashes: Sequence[int]) -> Column:
    """Build a predicate matching rows whose key hash is in ``hashes`` (see ``hot_keys``)."""
    return key_hash(keys).isin(list(hashes))


def with_salt(
    df: DataFrame,
    keys: Sequence[str],
    hot_hashes: Sequence[int],
    num_salts: int,
    salt_col: str,
) -> DataFrame:
    """Add a salt column with values in ``[0, num_salts)`` for hot keys and 0 for all other keys.

    The salt hashes the first non-key integer or timestamp column together with the partition ID,
    which spreads identical rows. Unlike a random salt, it is stable across task retries, so no
    row is duplicated.
    """
    candidate_cols = [
        f.name
        for f in df.schema
        if isinstance(f.dataType, IntegralType | TimestampType)
    ]
    hash_cols = columns([name for name in candidate_cols if name not in keys][:1])
    salt = pmod(F.hash(spark_partition_id(), *hash_cols), lit(num_salts))
    return df.withColumn(
        salt_col, when(has_key_in(keys, hot_hashes), salt).otherwise(0)
    )


def replicate_for_salts(
    df: DataFrame,
    keys: Sequence[str],
    hot_hashes: Sequence[int],
    num_salts: int,
    salt_col: str,
) -> DataFrame:
    """Replicate hot-key rows once per salt value to match ``with_salt``. Other rows get salt 0."""
    max_salt = when(has_key_in(keys, hot_hashes), num_salts - 1).otherwise(0)
    return df.withColumn(salt_col, explode(sequence(lit(0), max_salt)))


def lookup_join(
    left: DataFrame,
    right: DataFrame,
    on: Mapping[str, str],
    how: Literal["left", "left_anti", "left_semi"] = "left",
    *,
    where: Column | None = None,
    null_safe: bool = False,
    left_hot: Sequence[int] | None = None,
    right_hot: Sequence[int] | None = (),
    right_in_place: bool = False,
) -> DataFrame:
    """Equi-join two DataFrames with disjoint column names, salting hot keys to avoid skew.

    Args:
        on: Maps each left join key to its right join key.
        where: An extra join condition. If the right side has hot keys, it may reference only
            left columns.
        null_safe: Whether null keys match each other.
        left_hot: The left side's ``hot_keys``, or None to detect them.
        right_hot: The same for the right side of a 'left' join. The default assumes one row
            per key.
        right_in_place: The right side is cached by its join key and should not be reshuffled.
    """
    left_keys = list(on)
    right_keys = list(on.values())
    keys_equal = equal_columns(on, null_safe)
    condition = keys_equal if where is None else keys_equal & where
    if not right_in_place and fits_broadcast(right):
        return left.join(right, condition, how)

    if right_hot is None:
        right_hot = hot_keys(right.filter(all_not_null(right_keys)), right_keys)
    if left_hot is None:
        left_hot = hot_keys(
            left, left_keys, unless=is_small if right_in_place else is_tiny
        )
    if not right_in_place and not left.isStreaming and is_tiny(left):
        # Semi-join on the tiny batch's keys to prune the large table before it is shuffled.
        right = right.join(
            left.select(columns(left_keys)).distinct(), keys_equal, "left_semi"
        )

    joined_dfs = []
    if right_hot:
        left_lookup_df, left = _split_hot_keys(left, left_keys, right_hot)
        hot_right_df, right = _split_hot_keys(right, right_keys, right_hot)
        joined_dfs.append(
            _left_join_skewed_right(
                left_lookup_df, hot_right_df, on, right_hot, condition
            )
        )
    if not left_hot:
        joined_dfs.append(left.join(right, condition, how))
    elif right_in_place:
        hot_left_df, left = _split_hot_keys(left, left_keys, left_hot)
        right_lookup_df = right.filter(has_key_in(right_keys, left_hot))
        joined_dfs.append(left.join(right, condition, how))
        joined_dfs.append(
            _salted_join(hot_left_df, right_lookup_df, on, left_hot, condition, how)
        )
    else:
        joined_dfs.append(_salted_join(left, right, on, left_hot, condition, how))
    return reduce(DataFrame.unionByName, joined_dfs)


def _split_hot_keys(
    df: DataFrame, keys: Sequence[str], hot_hashes: Sequence[int]
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into hot-key rows and all remaining rows."""
    is_hot = has_key_in(keys, hot_hashes)
    return df.filter(is_hot), df.filter(~is_hot)


def _salted_join(
    skewed_df: DataFrame,
    lookup_df: DataFrame,
    on: Mapping[str, str],
    hot_hashes: Sequence[int],
    condition: Column,
    how: str,
) -> DataFrame:
    """Join by salting the skewed side's hot keys and replicating matching lookup rows per salt."""
    num_salts = get_salt_bucket_count(skewed_df.sparkSession)
    skewed_df = with_salt(skewed_df, list(on), hot_hashes, num_salts, "_salt")
    replicated_df = replicate_for_salts(
        lookup_df, list(on.values()), hot_hashes, num_salts, "_copy"
    )
    return skewed_df.join(replicated_df, condition & expr("_salt = _copy"), how).drop(
        "_salt", "_copy"
    )


def _left_join_skewed_right(
    left: DataFrame,
    right: DataFrame,
    on: Mapping[str, str],
    hot_hashes: Sequence[int],
    condition: Column,
) -> DataFrame:
    """Left outer join a skewed right side, salting the right rows instead of the left."""
    matched_df = _salted_join(
        right, left, dict(zip(on.values(), on)), hot_hashes, condition, "inner"
    )
    unmatched_df = left.join(
        right.select(columns(on.values())).distinct(), condition, "left_anti"
    )
    return unmatched_df.unionByName(matched_df, allowMissingColumns=True)
