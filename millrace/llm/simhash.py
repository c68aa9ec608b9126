"""Near-duplicate detection using SimHash fingerprints (Charikar, 2002) and vantage-point trees.

Fingerprints are deduplicated first, so exact duplicates collapse into one point. Each point is
replicated to a fixed number of shards, one per bit block, so every near-duplicate pair shares a
shard. Each task builds a tree over its shard, runs an exact pair search, and emits at most one edge
per point. The edges from all shards are then merged into connected components.
"""

import math
from collections.abc import Sequence
from functools import reduce
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    concat_ws,
    count,
    explode,
    expr,
    isnull,
    lit,
    min_by,
    pmod,
    struct,
    transform,
    xxhash64,
)

from millrace.errors import SettingsError
from millrace.execution import get_shuffle_partitions
from millrace.llm.batches import Words, map_text_batches
from millrace.llm.columns import (
    unnest_row,
    nest_row,
    repartition_small_input,
    tie_breaker,
)
from millrace.llm.components import connected_components
from millrace.llm.vantage_tree import label_components
from millrace.operators.skew import lookup_join
from millrace.workspace import materialize

SEED = 42

# Above this distance, nearly all points fall on both sides of a split and the tree prunes nothing.
MAX_DISTANCE = 6

_MIN_SHARD_POINTS = 2048
_MAX_SHARD_POINTS = 2_000_000

# A bucket is split again if it exceeds this multiple of the target shard size.
SHARD_SKEW_FACTOR = 4


def simhash(text: Column | str, shingle: int = 3) -> Column:
    """Compute a text's 64-bit SimHash as a long: the bitwise majority of its XXH64 shingle hashes.

    Shingles are n-grams of ``shingle`` words, ASCII-lowercased, joined by a single space and
    weighted by frequency. A bit is set only if over half of the hashes set it. A shorter text is
    treated as one shingle, and a text with no words hashes to zero.
    """
    if shingle < 1:
        raise SettingsError("shingle must be positive")
    return map_text_batches(
        text, lambda texts: [_compute_fingerprints(texts, shingle)], {"bits": "long"}
    )["bits"]


def mark_near_duplicates(
    docs: DataFrame,
    shingle: int = 3,
    max_distance: int = 2,
    *,
    shard_points: int | None = None,
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """Cluster rows by transitively linking fingerprints within Hamming distance ``max_distance``.

    Null and empty texts have fingerprint zero and are clustered like any other. Clustering depends
    only on the text, even when ids are duplicated or null. Empty input returns an empty result.

    Args:
        shard_points: Target number of fingerprints per shard. The default creates enough shards
            for all tasks. Does not affect the result.
        keep: Input columns to return, by default all. Omitting the text avoids shuffling it.

    Returns:
        The selected columns plus ``fingerprint``, ``component`` (the cluster's minimum fingerprint)
        and ``component_id`` (its minimum ``doc_id``, if any), replacing columns of the same name.
    """
    if not 0 <= max_distance <= MAX_DISTANCE:
        raise SettingsError(f"max_distance must lie between 0 and {MAX_DISTANCE}")
    fingerprint = simhash("text", shingle)
    rows = nest_row(
        repartition_small_input(docs),
        keep,
        doc_id=col("doc_id"),
        fingerprint=fingerprint,
    )
    rows = materialize(rows, "fingerprints")
    points = rows.groupBy(col("fingerprint").alias("node")).agg(
        F.min("doc_id").alias("first")
    )
    points = materialize(points, "points")
    edges = assign_shards(points.select("node"), max_distance, shard_points).groupBy(
        "shard"
    )
    edges = edges.applyInArrow(
        lambda shard: _link_near_duplicates(shard, max_distance),
        "node long, least long",
    )

    members = points.join(connected_components(edges), "node", "left").select(
        "node", "first", coalesce("least", "node").alias("component")
    )
    members = materialize(members, "members")
    component_ids = members.groupBy(col("component").alias("of")).agg(
        F.min("first").alias("component_id")
    )
    labeled = lookup_join(members, component_ids, {"component": "of"})
    marked = lookup_join(rows, labeled, {"fingerprint": "node"})
    return unnest_row(marked, "fingerprint", "component", "component_id")


def drop_near_duplicates(
    docs: DataFrame, shingle: int = 3, max_distance: int = 2
) -> DataFrame:
    """Keep exactly one row per ``mark_near_duplicates`` cluster, with its columns unchanged.

    The row with the smallest ``doc_id`` is kept. Nulls sort last, and a row hash breaks ties.
    """
    row_key = concat_ws(":", "doc_id", xxhash64("text", tie_breaker(docs)))
    rows = docs.select("doc_id", "text", row_key.alias("identity"))
    marked = mark_near_duplicates(
        rows, shingle, max_distance, keep=["doc_id", "identity"]
    )
    sort_key = struct(isnull("doc_id"), "doc_id", "identity")
    canonical_keys = marked.groupBy("component").agg(
        min_by("identity", sort_key).alias("identity")
    )
    # The join and the exact deduplication share a single shuffle of the texts.
    row_number = F.row_number().over(Window.partitionBy("identity").orderBy("identity"))
    deduplicated = (
        nest_row(docs, identity=row_key).withColumn("n", row_number).filter("n = 1")
    )
    return unnest_row(deduplicated.join(canonical_keys, "identity", "left_semi"))


def assign_shards(
    points: DataFrame, max_distance: int, shard_points: int | None = None
) -> DataFrame:
    """Assign each distinct ``node`` to size-bounded shards so that every close pair shares one.

    The bits are divided into ``max_distance + 1`` masks, so a close pair matches under at least
    one. Points that match under a mask form a bucket, and whole buckets are grouped into shards.
    Outside dense clusters, each point therefore has ``max_distance + 1`` replicas regardless of the
    number of points and shards.
    """
    n_points = points.count()
    points_per_task = n_points // get_shuffle_partitions(points.sparkSession)
    shard_points = shard_points or min(
        max(points_per_task, _MIN_SHARD_POINTS), _MAX_SHARD_POINTS
    )
    bits = np.int64(1) << np.arange(64)
    masks = lit(
        [int(bits[i :: max_distance + 1].sum()) for i in range(max_distance + 1)]
    )
    root_bucket = points.withColumns({"part": lit(0), "masks": masks})
    buckets = _split_oversized_buckets(
        _explode_by_masks(root_bucket),
        max_distance,
        max(SHARD_SKEW_FACTOR * shard_points, 1 << max_distance),
    )
    n_shards = max(math.ceil(buckets.count() / shard_points), 1)
    return buckets.select("node", pmod("part", n_shards).alias("shard"))


def _compute_fingerprints(texts: pa.Array, shingle: int) -> np.ndarray:
    words = Words.of(pc.ascii_lower(texts))
    shingle_counts = np.maximum(words.counts() - shingle + 1, words.counts() > 0)
    starts, doc_indices = words.leading(shingle_counts)
    shingles = words.phrases(
        starts, np.minimum(starts + shingle, words.bounds[doc_indices + 1])
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(SEED)), "<u8", len(starts)
    )

    # Per-byte histograms take 8 passes over the hashes, versus 64 for counting each bit.
    byte_to_bits = np.unpackbits(
        np.arange(256, dtype=np.uint8)[:, None], axis=1
    ).astype(float)
    fingerprints = np.empty((len(texts), 8), np.uint8)
    bin_offsets = 256 * doc_indices
    for i, values in enumerate(hashes.view(np.uint8).reshape(-1, 8).T):
        histogram = np.bincount(
            bin_offsets + values, minlength=256 * len(texts)
        ).reshape(-1, 256)
        fingerprints[:, i] = np.packbits(
            2 * (histogram @ byte_to_bits) > shingle_counts[:, None]
        )
    return fingerprints.view("<i8").ravel()


def _explode_by_masks(buckets: DataFrame) -> DataFrame:
    """Replicate each point once per entry in ``masks``, bucketing it by the masked bits."""
    exploded = buckets.select("node", "part", explode("masks").alias("mask"))
    return exploded.selectExpr("node", "xxhash64(part, mask, node & mask) AS part")


def _split_oversized_buckets(
    buckets: DataFrame, max_distance: int, max_size: int
) -> DataFrame:
    """Split buckets with over ``max_size`` points (dense clusters) on their varying bits.

    Each new bucket has fewer varying bits, so a few iterations bring all of them within the limit.
    """
    within_limit = []
    while not (
        oversized := materialize(
            _find_oversized_buckets(buckets, max_distance, max_size), "crowds"
        )
    ).isEmpty():
        joined = lookup_join(buckets, oversized, {"part": "crowd"})
        within_limit.append(joined.filter("crowd IS NULL").select("node", "part"))
        buckets = materialize(_explode_by_masks(joined), "parts")
    return reduce(DataFrame.unionByName, within_limit, buckets)


def _find_oversized_buckets(
    buckets: DataFrame, max_distance: int, max_size: int
) -> DataFrame:
    """Return each bucket with over ``max_size`` points as ``crowd``, with ``masks`` to split it."""
    bits = expr(
        "array_remove(transform(sequence(0, 63), i -> varying & shiftleft(1L, i)), 0L)"
    )

    def build_mask(mask_index: Column) -> Column:
        mask_bits = F.filter(bits, lambda _, i: i % (max_distance + 1) == mask_index)
        return aggregate(
            mask_bits, lit(0).cast("bigint"), lambda acc, bit: acc.bitwiseOR(bit)
        )

    return (
        buckets.groupBy(col("part").alias("crowd"))
        .agg(count("*").alias("n"), expr("bit_or(node) ^ bit_and(node) AS varying"))
        .filter(col("n") > max_size)
        .select(
            "crowd",
            transform(lit(list(range(max_distance + 1))), build_mask).alias("masks"),
        )
    )


def _link_near_duplicates(shard: pa.Table, max_distance: int) -> pa.Table:
    points = np.unique(shard["node"].to_numpy().view(np.uint64))
    roots = points[label_components(points, max_distance)]
    smaller, larger = np.sort(np.array([points, roots]).view(np.int64), axis=0)[
        :, points != roots
    ]
    return pa.table({"node": larger, "least": smaller})
