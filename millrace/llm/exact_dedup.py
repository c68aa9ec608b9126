"""Exact deduplication that handles heavy hitters separately, using only SQL functions.

Shuffling by digest would send all duplicates of a very common text to one task. A Misra-Gries
sketch finds candidate heavy hitters, and an aggregation over just those verifies their counts and
selects the ids to keep. That small table is broadcast, so their duplicates are resolved without a
shuffle. Only the remaining rows are shuffled.

Among equal texts, the row with the largest ``doc_id`` is kept. Null text equals empty text and null
ids rank last. Ties are broken by the other columns, so exactly one row is kept.
"""

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    call_function,
    col,
    count,
    desc_nulls_last,
    explode,
    expr,
    lit,
    min_by,
    monotonically_increasing_id,
    pmod,
    row_number,
    sha2,
    struct,
    xxhash64,
)

from millrace.errors import SettingsError
from millrace.execution import get_shuffle_partitions
from millrace.llm.columns import unnest_row, nest_row, or_empty, tie_breaker
from millrace.workspace import materialize

HEAVY_HITTER_SHARE = 0.001

# There are at most 1 / heavy_share heavy hitters, so this limits the broadcast to about 10 MB.
MIN_HEAVY_HITTER_SHARE = 0.00001

# Digests are partitioned across this many sketches, so that no single task merges them all.
_NUM_SKETCHES = 32

# A sketch finds every item that accounts for more than 7 / counters of its rows.
_COUNTERS_PER_HEAVY_DIGEST = 8

Normaliser = Callable[[Column], Column]


def mark_exact_duplicates(
    docs: DataFrame,
    *,
    normalise: Normaliser | None = None,
    heavy_share: float | None = None,
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """Annotate every row with its duplicate group and which row of that group is kept.

    Args:
        normalise: Optional function applied to the texts before they are compared.
        heavy_share: Fraction of rows at which a text counts as a heavy hitter and skips the
            shuffle. It does not affect the result. Defaults to 0.001, or to one shuffle
            partition's share if that is smaller.
        keep: Input columns to return (default: all). Omit the text to avoid shuffling it.

    Returns:
        Those columns plus ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``, which replace
        any columns of the same name. Empty input produces an empty result.
    """
    df = _with_digest(docs, normalise, keep).withColumn(
        "number", monotonically_increasing_id()
    )
    df = materialize(df, "digests")
    df = df.join(broadcast(find_heavy_hitters(df, heavy_share)), "text_sha256", "left")
    rank_window = _digest_window()
    group_window = rank_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    regular_df = df.filter("group_size IS NULL").withColumns(
        {
            "keep_id": F.max("doc_id").over(group_window),
            "group_size": count("*").over(group_window),
            "kept": row_number().over(rank_window) == 1,
        }
    )
    # Many rows may share keep_id, so select one per heavy hitter by its unique row number.
    heavy_df = df.filter("group_size IS NOT NULL")
    survivor = min_by("number", struct("tie", "number")).alias("winner")
    survivors_df = (
        heavy_df.filter(_is_keep_candidate()).groupBy("text_sha256").agg(survivor)
    )
    marked_heavy_df = heavy_df.join(broadcast(survivors_df), "text_sha256")
    marked_heavy_df = marked_heavy_df.withColumn("kept", expr("number = winner")).drop(
        "winner"
    )
    return unnest_row(
        regular_df.unionByName(marked_heavy_df),
        "keep_id",
        "group_size",
        "kept",
        "text_sha256",
    )


def drop_exact_duplicates(
    docs: DataFrame,
    *,
    normalise: Normaliser | None = None,
    heavy_share: float | None = None,
) -> DataFrame:
    """Return the rows that ``mark_exact_duplicates`` keeps, with the input columns unchanged."""
    df = _with_digest(docs, normalise, None)
    heavy_df = find_heavy_hitters(
        materialize(df.select("doc_id", "text_sha256"), "digests"), heavy_share
    )
    candidates_df = df.join(broadcast(heavy_df), "text_sha256", "left").filter(
        _is_keep_candidate()
    )
    ranked_df = candidates_df.withColumn("rank", row_number().over(_digest_window()))
    return unnest_row(ranked_df.filter("rank = 1"))


def find_heavy_hitters(
    digests_df: DataFrame, heavy_share: float | None = None
) -> DataFrame:
    """Find duplicated ``text_sha256`` values that make up at least ``heavy_share`` of the rows.

    There are at most 1 / heavy_share of them, each returned with its exact ``group_size`` and
    ``keep_id``. Candidates come from Spark's ``approx_top_k``, the mergeable Misra-Gries sketch of
    Anderson et al. (2017). A digest that the sketch misses is simply shuffled like any other.
    """
    if heavy_share is None:
        partition_share = 1 / get_shuffle_partitions(digests_df.sparkSession)
        heavy_share = max(
            min(HEAVY_HITTER_SHARE, partition_share), MIN_HEAVY_HITTER_SHARE
        )
    if not MIN_HEAVY_HITTER_SHARE <= heavy_share <= 1:
        raise SettingsError(
            f"heavy_share must lie between {MIN_HEAVY_HITTER_SHARE} and 1"
        )
    counters = lit(
        max(math.ceil(_COUNTERS_PER_HEAVY_DIGEST / heavy_share / _NUM_SKETCHES), 16)
    )
    items_df = digests_df.select(
        "doc_id", "text_sha256", xxhash64("text_sha256").alias("item")
    )
    candidates_df = (
        items_df.groupBy(pmod("item", lit(_NUM_SKETCHES)))
        .agg(
            call_function("approx_top_k", col("item"), counters, counters).alias(
                "frequent"
            )
        )
        .select(explode("frequent.item").alias("item"))
    )
    verified_df = (
        items_df.join(broadcast(candidates_df), "item", "left_semi")
        .groupBy("text_sha256")
        .agg(F.max("doc_id").alias("keep_id"), count("*").alias("group_size"))
        .filter(col("group_size") >= max(heavy_share * digests_df.count(), 2))
    )
    return materialize(verified_df, "heavy")


def _with_digest(
    docs: DataFrame, normalise: Normaliser | None, keep: Sequence[str] | None
) -> DataFrame:
    text = or_empty(normalise(or_empty("text")) if normalise else "text")
    return nest_row(
        docs,
        keep,
        doc_id=col("doc_id"),
        tie=tie_breaker(docs),
        text_sha256=sha2(text, 256),
    )


def _is_keep_candidate() -> Column:
    return col("group_size").isNull() | col("doc_id").eqNullSafe(col("keep_id"))


def _digest_window():
    return Window.partitionBy("text_sha256").orderBy(desc_nulls_last("doc_id"), "tie")
