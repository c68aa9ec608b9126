"""Document tokenization and packing into training sequences with little padding.

Only documents longer than a sequence are split (Ding et al., 2024). The steps are
``tokenize_and_chunk``, ``pack_chunks`` and ``assemble_sequences``. Token ids are stored as
little-endian unsigned 32-bit integers in a binary column.
"""

import math
import os
from collections import defaultdict
from collections.abc import Iterator
from itertools import chain
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    count,
    count_if,
    expr,
    lit,
    monotonically_increasing_id,
    pmod,
    sort_array,
    struct,
    xxhash64,
)
from tokenizers import Tokenizer

from millrace.errors import SettingsError
from millrace.llm.batches import (
    LARGE_SLICE_BYTES,
    Words,
    sizes_to_offsets,
    pack,
    iter_chunk_ranges,
    iter_slices,
    unpack,
)
from millrace.llm.bin_search import best_fit_decreasing, improve_packing
from millrace.llm.columns import (
    unnest_row,
    nest_row,
    repartition_small_input,
    or_empty,
    tie_breaker,
)
from millrace.operators.skew import lookup_join
from millrace.workspace import materialize

CAPACITY = 2048

_TOKEN_ID_DTYPE = np.dtype("<u4")
_ENCODE_BATCH_BYTES = 64 << 10
_WORD_BATCH_SIZE = 1 << 18
_TOKEN_CACHE_BYTES = 32 << 20

# Duplicate rows that would fill more than this fraction of a shard are salted across shards.
_HOT_KEY_SHARE = 0.1


def tokenize_and_chunk(
    docs: DataFrame,
    tokenizer_path: str,
    eos_id: int,
    capacity: int = CAPACITY,
    *,
    word_by_word: bool = False,
) -> DataFrame:
    """Tokenize each full text, append ``eos_id``, and split into chunks of up to ``capacity`` ids.

    A null or empty text gives one chunk containing only the EOS token. Duplicate rows are chunked
    independently, null document ids are preserved, and empty input gives empty output.

    Args:
        tokenizer_path: Path to a JSON file for the ``tokenizers`` library.
        word_by_word: Encode each distinct word only once, giving the same ids several times faster.
            Requires a tokenizer that drops whitespace and never uses context across it.

    Returns:
        ``doc_id``, ``piece`` (zero-based chunk index), ``start`` (token offset in the document),
        ``length`` and ``ids``. Other input columns are dropped.
    """
    if capacity < 1:
        raise SettingsError("capacity must be positive")
    tokenizer = Tokenizer.from_file(tokenizer_path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    # Each worker deserialises a broadcast once, so a token cache stored in it persists across tasks.
    empty_cache = {"words": pa.array([], pa.string()), "ids": pa.array([], pa.binary())}
    broadcast_state = docs.sparkSession.sparkContext.broadcast(
        (tokenizer, SimpleNamespace(**empty_cache))
    )

    def chunk_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        for batch in batches:
            for slice_start, texts in iter_slices(batch["text"], LARGE_SLICE_BYTES):
                for text_start, ids, offsets in _encode(
                    texts, word_by_word, *broadcast_state.value
                ):
                    ids_with_eos = np.insert(ids, offsets[1:], eos_id)
                    doc_ids = batch["doc_id"][slice_start + text_start :]
                    yield _split_into_chunks(
                        doc_ids, ids_with_eos, np.diff(offsets) + 1, capacity
                    )

    texts = repartition_small_input(docs).select(
        "doc_id", or_empty("text").alias("text")
    )
    id_type = texts.schema["doc_id"].dataType.simpleString()
    return texts.mapInArrow(
        chunk_batches,
        f"doc_id {id_type}, piece int, start long, length long, ids binary",
    )


def pack_chunks(
    chunks: DataFrame, capacity: int = CAPACITY, *, shard_pieces: int = 20_000
) -> DataFrame:
    """Assign every chunk to a sequence by bin packing on ``length``.

    Rows are hash-partitioned into shards, so each shard samples the full length distribution. Each
    shard is packed with best-fit decreasing and then improved by swaps. Duplicate rows are placed
    independently, and heavily duplicated rows are salted across all shards. Ties are broken by
    hash, and empty input gives empty output. A length that is null or outside 1 to ``capacity``
    raises ``SettingsError``.

    Args:
        shard_pieces: Target number of rows that a task packs at once. Each shard may leave one more
            partially filled sequence than a global search would.

    Returns:
        The input columns plus ``sequence_id`` and the ``offset`` in that sequence, which replace
        any of the same name. Chunks in a sequence are contiguous from offset 0.
    """
    df = nest_row(
        chunks,
        length=col("length").cast("bigint"),
        draw=xxhash64(tie_breaker(chunks.drop("ids"))),
        number=monotonically_increasing_id(),
    )
    df = materialize(df, "pieces")
    is_valid_length = col("length").between(1, capacity)
    n_rows, n_valid = df.agg(count("*"), count_if(is_valid_length)).first()
    if n_valid < n_rows:
        raise SettingsError(
            f"{n_rows - n_valid} pieces have no length from 1 to {capacity}"
        )
    df = _salt_hot_keys(df, max(_HOT_KEY_SHARE * shard_pieces, 1))
    shards = df.withColumn(
        "shard", pmod("draw", max(math.ceil(n_rows / shard_pieces), 1))
    )
    schema = df.select("row").schema.add("sequence_id", "long").add("offset", "long")
    packed = shards.groupBy("shard").applyInArrow(
        lambda shard: _pack_shard(shard, capacity), schema
    )
    return unnest_row(packed, "sequence_id", "offset")


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence: ``sequence_id``, ``length``, ``ids`` and chunk ``offsets``."""
    sorted_chunks = sort_array(collect_list(struct("offset", "ids"))).alias("parts")
    token_ids = aggregate("parts.ids", lit(b""), lambda acc, ids: concat(acc, ids))
    return (
        packed.groupBy("sequence_id")
        .agg(F.sum("length").alias("length"), sorted_chunks)
        .select(
            "sequence_id",
            "length",
            token_ids.alias("ids"),
            expr("parts.offset AS offsets"),
        )
    )


def _encode(
    texts: pa.Array, word_by_word: bool, tokenizer: Tokenizer, cache: SimpleNamespace
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield the start index, flattened token ids and per-text offsets for each batch of texts."""
    if not word_by_word:
        yield 0, *unpack(_tokenize(texts, tokenizer), _TOKEN_ID_DTYPE)
        return
    words, indices, offsets = Words.of(texts).distinct()
    encoded = _tokenize_with_cache(words, tokenizer, cache)
    for start, stop in iter_chunk_ranges(offsets, _WORD_BATCH_SIZE):
        ids, word_offsets = unpack(
            encoded.take(indices[offsets[start] : offsets[stop]]), _TOKEN_ID_DTYPE
        )
        yield start, ids, word_offsets[offsets[start : stop + 1] - offsets[start]]


def _tokenize_with_cache(
    words: pa.Array, tokenizer: Tokenizer, cache: SimpleNamespace
) -> pa.Array:
    """Tokenize distinct words, caching the first ones seen, which include the common words."""
    cache_indices = pc.index_in(words, cache.words).fill_null(-1).to_numpy().copy()
    uncached_words = words.filter(cache_indices < 0)
    cache_indices[cache_indices < 0] = len(cache.words) + np.arange(len(uncached_words))
    ids = pa.concat_arrays([cache.ids, _tokenize(uncached_words, tokenizer)])
    if cache.words.nbytes + cache.ids.nbytes < _TOKEN_CACHE_BYTES:
        cache.words, cache.ids = pa.concat_arrays([cache.words, uncached_words]), ids
    return ids.take(cache_indices)


def _tokenize(texts: pa.Array, tokenizer: Tokenizer) -> pa.Array:
    arrays = [pa.array([], pa.binary())]
    for _, text_slice in iter_slices(texts, _ENCODE_BATCH_BYTES):
        encodings = tokenizer.encode_batch_fast(
            text_slice.to_pylist(), add_special_tokens=False
        )
        ids = [encoding.ids for encoding in encodings]
        arrays.append(
            pack(
                np.fromiter(chain.from_iterable(ids), _TOKEN_ID_DTYPE),
                sizes_to_offsets([*map(len, ids)]),
            )
        )
    return pa.concat_arrays(arrays)


def _split_into_chunks(
    doc_ids: pa.Array, ids: np.ndarray, doc_lengths: np.ndarray, capacity: int
) -> pa.RecordBatch:
    chunk_counts = -(-doc_lengths // capacity)
    doc_indices = np.repeat(np.arange(len(doc_lengths)), chunk_counts)
    chunk_indices = (
        np.arange(len(doc_indices)) - sizes_to_offsets(chunk_counts)[doc_indices]
    )
    chunk_lengths = np.minimum(
        doc_lengths[doc_indices] - chunk_indices * capacity, capacity
    )
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_indices),
            "piece": chunk_indices.astype(np.int32),
            "start": chunk_indices * capacity,
            "length": chunk_lengths,
            "ids": pack(ids, sizes_to_offsets(chunk_lengths)),
        }
    )


def _salt_hot_keys(df: DataFrame, threshold: float) -> DataFrame:
    """Salt each ``draw`` hash shared by more than ``threshold`` rows with the row's ``number``."""
    hot_keys = (
        df.groupBy(col("draw").alias("crowd")).count().filter(col("count") > threshold)
    )
    joined = lookup_join(
        df, materialize(hot_keys.select("crowd"), "crowds"), {"draw": "crowd"}
    )
    return joined.selectExpr(
        "row", "length", "nvl2(crowd, xxhash64(draw, number), draw) AS draw"
    )


def _pack_shard(shard: pa.Table, capacity: int) -> pa.Table:
    lengths = shard["length"].to_pylist()
    rows_by_length = defaultdict(list)
    for row in np.argsort(shard["draw"].to_numpy()).tolist():
        rows_by_length[lengths[row]].append(row)
    sequence_ids, offsets = np.empty((2, len(lengths)), np.int64)
    bins = improve_packing(best_fit_decreasing(lengths, capacity), capacity)
    for sequence_id, sizes in enumerate(bins, shard["shard"][0].as_py() << 32):
        offset = 0
        for size in sizes:
            row = rows_by_length[size].pop()
            sequence_ids[row], offsets[row] = sequence_id, offset
            offset += size
    return pa.table(
        {"row": shard["row"], "sequence_id": sequence_ids, "offset": offsets}
    )
