"""Substring deduplication over sliding word windows, with a count-min sketch prefilter.

Most windows are unique, and grouping all of them would shuffle many times the corpus size. Instead,
the texts are shuffled once into blocks, and three passes reuse that shuffle output:

1. Each block sketches its windows, using four bytes per window. The count-min sketch (Cormode and
   Muthukrishnan, 2005) is sharded by hash, so it scales with the corpus and never has to fit on one
   machine. Each shard merges the blocks' partial sketches and returns one bit per entry.
2. The sketch never underestimates, so only windows with an estimated count above one can be
   duplicates. Only these candidates are grouped by their 128-bit digest: first within each block,
   so that even a passage found in every document is emitted once per block, then across blocks.
3. The positions of all occurrences except the first are sent back to their blocks, which remove
   the words.
"""

import math
import re
from collections.abc import Callable
from itertools import compress

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    octet_length,
    shiftright,
    shiftrightunsigned,
    xxhash64,
)

from millrace.errors import SettingsError
from millrace.execution import get_shuffle_partitions
from millrace.llm.batches import Words, sizes_to_offsets, pack, sum_segments, unpack
from millrace.llm.columns import non_text_columns, unnest_row, nest_row

_MIN_BLOCK_BYTES = 256 << 10

# One odd multiplier per sketch row. At this width, the false positive rate is 1 in 280 windows.
_ROW_MULTIPLIERS = (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB)
_COUNTERS_PER_ENTRY = 6

_OCCURRENCE_DTYPE = np.dtype(
    [("high", "<u8"), ("low", "<u8"), ("place", "<u4"), ("rank", "<i8")]
)
_WORD_AND_WHITESPACE = re.compile(r"\S+\s*", re.ASCII)


def remove_repeated_windows(
    docs: DataFrame, window: int = 20, *, block_bytes: int = 8 << 20
) -> DataFrame:
    """Remove every word covered by a window that duplicates an earlier window.

    Windows are ordered by ``doc_id``, then by start position, and are compared on the original
    text. Null ids sort last, rows with the same id are ordered by a hash of their text, and one of
    any identical rows counts as the first. Texts with nothing to remove, including null, empty and
    short texts, are unchanged. Empty input returns an empty result.

    Args:
        window: The number of consecutive words that must match to count as a duplicate.
        block_bytes: Bytes of text a task processes at once, using about 20 times as much memory.
            Larger blocks produce fewer, larger shuffle rows. Does not affect the result.

    Returns:
        The input columns, with duplicate words and their trailing whitespace removed from ``text``,
        plus ``n_words`` (before removal) and ``n_removed``, replacing columns of the same name.
    """
    if window < 1 or block_bytes < 1:
        raise SettingsError("window and block_bytes must be positive")
    n_blocks = _count_blocks(docs, block_bytes)
    rows = nest_row(
        docs,
        non_text_columns(docs),
        text=col("text"),
        rank=coalesce(col("doc_id").cast("bigint"), lit(2**63 - 1)),
        tie=shiftrightunsigned(xxhash64("doc_id", "text"), 1),
    )
    n_partitions = min(n_blocks, get_shuffle_partitions(docs.sparkSession))

    def group_by_id(id_col: str, df: DataFrame) -> GroupedData:
        """Group by id, assigning groups to partitions round-robin. Hashing would be uneven."""
        return df.repartitionById(n_partitions, id_col).groupBy(id_col)

    # Blocks are ranges of `tie`, so block ids order rows sharing a doc_id without shuffling `tie`.
    block_id = shiftright(shiftright("tie", 31) * n_blocks, 32).cast("int")
    blocks = group_by_id("block", rows.withColumn("block", block_id))

    def cogroup_with_blocks(
        shard_results: DataFrame, func: Callable, schema
    ) -> DataFrame:
        return blocks.cogroup(group_by_id("block", shard_results)).applyInArrow(
            lambda block, results: func(_Block(block, window, n_blocks), results),
            schema,
        )

    sketches = blocks.applyInArrow(
        lambda block: _Block(block, window, n_blocks).sketch(),
        "shard int, block int, entries binary",
    )
    estimates = group_by_id("shard", sketches).applyInArrow(
        _estimate_repeats, "shard int, block int, repeated binary"
    )
    candidates = cogroup_with_blocks(
        estimates,
        _Block.candidates,
        "shard int, block int, firsts binary, places binary",
    )
    duplicates = group_by_id("shard", candidates).applyInArrow(
        _find_duplicate_positions, "block int, places binary"
    )
    schema = rows.select("row", "text").schema
    deduplicated = cogroup_with_blocks(
        duplicates, _Block.cut, schema.add("n_words", "long").add("n_removed", "long")
    )
    return unnest_row(deduplicated, "text", "n_words", "n_removed")


def count_min_estimates(keys: np.ndarray) -> np.ndarray:
    """Estimate the count of each 32-bit key with a sketch sized to fit. Never underestimates."""
    width = np.uint64(_COUNTERS_PER_ENTRY * len(keys))
    estimates = np.full(len(keys), len(keys))
    for multiplier in _ROW_MULTIPLIERS:
        buckets = ((keys * np.uint64(multiplier) >> 32) * width >> 32).view(np.int64)
        np.minimum(estimates, np.bincount(buckets)[buckets], out=estimates)
    return estimates


def _count_blocks(docs: DataFrame, block_bytes: int) -> int:
    total_bytes = docs.agg(F.sum(octet_length("text"))).first()[0] or 1
    n_partitions = min(
        get_shuffle_partitions(docs.sparkSession),
        math.ceil(total_bytes / _MIN_BLOCK_BYTES),
    )
    return n_partitions * math.ceil(total_bytes / n_partitions / block_bytes)


class _Block:
    """One block of documents, sorted so that word positions are stable across passes."""

    def __init__(self, rows: pa.Table, window: int, n_shards: int):
        self.rows = rows.sort_by([("rank", "ascending"), ("tie", "ascending")])
        self.window, self.shards = window, n_shards
        self.words = Words.of(self.rows["text"].combine_chunks().fill_null(""))

    def sketch(self) -> pa.Table:
        """Build the block's sparse sketch: the keys per shard, with repeated keys listed twice."""
        entries, shard_ids, offsets = self._entries(self._keys(self._windows()[1]))
        return self._to_shards(
            shard_ids, entries=pack(entries.astype(np.uint32), offsets)
        )

    def candidates(self, estimates: pa.Table) -> pa.Table:
        """Emit, by shard, each candidate's first local occurrence and its duplicates' positions."""
        positions, digests = self._windows()
        keys = self._keys(digests)
        entries, _, offsets = self._entries(keys)
        bitmap, byte_offsets = unpack(estimates.sort_by("shard")["repeated"], np.uint8)
        candidate_keys = entries[
            np.unpackbits(bitmap).view(bool)[_bit_offsets(offsets, byte_offsets)]
        ]
        indices = np.flatnonzero(pc.is_in(pa.array(keys), pa.array(candidate_keys)))
        indices = indices[np.argsort(keys[indices] >> 32, kind="stable")]

        occurrences = np.empty(len(indices), _OCCURRENCE_DTYPE)
        occurrences["high"], occurrences["low"], occurrences["place"] = (
            *digests[indices].T,
            positions[indices],
        )
        doc_indices = (
            np.searchsorted(self.words.bounds, occurrences["place"], "right") - 1
        )
        occurrences["rank"] = self.rows["rank"].to_numpy()[doc_indices]
        is_duplicate = _is_duplicate_occurrence(occurrences)
        shard_ids, sizes = np.unique(
            keys[indices[~is_duplicate]] >> 32, return_counts=True
        )
        # Route duplicates found within the block by block id, to avoid skewing a hot window's shard.
        return self._to_shards(
            np.append(shard_ids.astype(int), self.rows["block"][0].as_py()),
            firsts=pack(
                occurrences[~is_duplicate], sizes_to_offsets(np.append(sizes, 0))
            ),
            places=pack(
                occurrences["place"][is_duplicate],
                sizes_to_offsets(np.append(0 * sizes, is_duplicate.sum())),
            ),
        )

    def cut(self, duplicates: pa.Table) -> pa.Table:
        """Remove the windows that start at the given positions from the documents."""
        starts = unpack(duplicates["places"], np.uint32)[0]
        offsets = self.words.bounds
        coverage_deltas = np.zeros(offsets[-1] + 1, np.int32)
        coverage_deltas[starts] += 1
        coverage_deltas[starts + self.window] -= 1
        keep_mask = np.cumsum(coverage_deltas[:-1]) == 0
        n_removed = sum_segments(~keep_mask, offsets)
        texts = self.rows["text"].to_pylist()
        for i in np.flatnonzero(n_removed):
            doc_mask = keep_mask[offsets[i] : offsets[i + 1]].tolist()
            texts[i] = "".join(
                compress(_WORD_AND_WHITESPACE.findall(texts[i]), doc_mask)
            )
        return pa.table(
            {
                "row": self.rows["row"],
                "text": pa.array(texts, self.rows["text"].type),
                "n_words": self.words.counts(),
                "n_removed": n_removed,
            }
        )

    def _windows(self) -> tuple[np.ndarray, np.ndarray]:
        """Return each window's start position and its digest as two 64-bit integers."""
        positions, _ = self.words.leading(
            np.maximum(self.words.counts() - self.window + 1, 0)
        )
        digests = map(
            xxhash.xxh3_128_digest,
            self.words.phrases(positions, positions + self.window),
        )
        return positions, np.fromiter(digests, "S16", len(positions)).view(
            "<u8"
        ).reshape(-1, 2)

    def _keys(self, digests: np.ndarray) -> np.ndarray:
        """Pack each window's shard id into the high 32 bits and its sketch key into the low 32."""
        return digests[:, 0] % np.uint64(self.shards) << 32 | digests[:, 1] >> 32

    @staticmethod
    def _entries(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        keys = np.sort(keys)
        entries = np.concatenate([keys[:2], keys[2:][keys[2:] != keys[:-2]]])
        shard_ids, sizes = np.unique(entries >> 32, return_counts=True)
        return entries, shard_ids, sizes_to_offsets(sizes)

    def _to_shards(self, shard_ids: np.ndarray, **payload: pa.Array) -> pa.Table:
        block_ids = pa.repeat(self.rows["block"][0], len(shard_ids))
        return pa.table(
            {"shard": shard_ids.astype(np.int32), "block": block_ids, **payload}
        )


def _estimate_repeats(sketches: pa.Table) -> pa.Table:
    """Merge one shard's partial sketches and return a bitmap of possible duplicates per block."""
    keys, offsets = unpack(sketches["entries"], np.uint32)
    byte_offsets = sizes_to_offsets((np.diff(offsets) + 7) // 8)
    bits = np.zeros(8 * byte_offsets[-1], bool)
    bits[_bit_offsets(offsets, byte_offsets)] = count_min_estimates(keys) > 1
    bitmaps = pack(np.packbits(bits), byte_offsets)
    return sketches.select(["shard", "block"]).append_column("repeated", bitmaps)


def _find_duplicate_positions(candidates: pa.Table) -> pa.Table:
    """Group one shard's candidates by digest and return the duplicate positions for each block."""
    candidates = candidates.sort_by("block")
    occurrences, offsets = unpack(candidates["firsts"], _OCCURRENCE_DTYPE)
    is_duplicate = _is_duplicate_occurrence(occurrences)
    across_blocks = pack(
        occurrences["place"][is_duplicate], sizes_to_offsets(is_duplicate)[offsets]
    )
    within_blocks = candidates["places"].combine_chunks().cast(pa.binary())
    positions = pc.binary_join_element_wise(across_blocks, within_blocks, b"")
    return pa.table({"block": candidates["block"], "places": positions})


def _is_duplicate_occurrence(occurrences: np.ndarray) -> np.ndarray:
    """Flag all but the first occurrence of each digest. Input order breaks ties within a doc id."""
    sort_keys = ("high", "low", "rank")
    table = pa.table(
        {name: np.ascontiguousarray(occurrences[name]) for name in sort_keys}
    )
    order = pc.sort_indices(
        table, [(name, "ascending") for name in sort_keys]
    ).to_numpy()
    high = occurrences["high"][order]
    low = occurrences["low"][order]
    is_duplicate = np.zeros(len(occurrences), bool)
    is_duplicate[order[1:]] = (high[1:] == high[:-1]) & (low[1:] == low[:-1])
    return is_duplicate


def _bit_offsets(offsets: np.ndarray, byte_offsets: np.ndarray) -> np.ndarray:
    """Return each entry's bit offset in a bitmap whose segments are byte-aligned."""
    return np.arange(offsets[-1]) + np.repeat(
        (8 * byte_offsets - offsets)[:-1], np.diff(offsets)
    )
