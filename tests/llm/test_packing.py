"""Tests for tokenization, bin packing local search and sequence assembly."""

import random
import zlib
from collections import Counter
from itertools import chain

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from millrace import SettingsError
from millrace.llm import plans
from millrace.llm.bin_search import best_fit_decreasing, improve_packing
from millrace.llm.packing import assemble_sequences, tokenize_and_chunk, pack_chunks
from millrace.llm.tokenizer_files import resolve_tokenizer_path
from millrace.session import scoped_settings
from tests.llm.texts import EDGE_CASE_TEXTS, prose
from tests.support import collect_dicts, collect_tuples


def encode_unchunked(tokenizer_name: str, texts: list[str | None]) -> list[bytes]:
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(tokenizer_name))
    encodings = (
        tokenizer.encode(text or "", add_special_tokens=False) for text in texts
    )
    return [np.array([*encoding.ids, 0], "<u4").tobytes() for encoding in encodings]


@settings(deadline=None)
@given(st.lists(st.integers(1, 30)))
def test_local_search_preserves_items_and_never_worsens_packing(sizes):
    initial_bins = best_fit_decreasing(sizes, 30)
    improved_bins = improve_packing(initial_bins, 30)
    assert Counter(chain(*improved_bins)) == Counter(sizes) and all(
        0 < sum(items) <= 30 for items in improved_bins
    )
    assert len(improved_bins) <= len(initial_bins)
    assert sum(sum(items) ** 2 for items in improved_bins) >= sum(
        sum(items) ** 2 for items in initial_bins
    )


@pytest.mark.parametrize(
    ("bins", "capacity"),
    [
        ([[6], [3], [9]], 10),
        ([[4, 4], [3, 3, 3], [3]], 10),
        ([[11, 4, 4], [9, 6], [6]], 20),
    ],
    ids=["move", "one for one", "two for one"],
)
def test_each_swap_type_can_empty_a_bin(bins, capacity):
    assert len(improve_packing(bins, capacity)) == 2


def test_local_search_reduces_bin_count_when_best_fit_is_suboptimal():
    rng = random.Random(0)
    initial_bins = best_fit_decreasing(
        (rng.randint(400, 900) for _ in range(3000)), 2048
    )
    assert len(improve_packing(initial_bins, 2048)) < 0.97 * len(initial_bins)


@pytest.mark.parametrize(
    ("name", "word_by_word"), [(plans.TOKENIZER, True), ("byte_bpe_50k.json", False)]
)
def test_documents_round_trip_through_packed_sequences(numbered, name, word_by_word):
    texts = [
        *EDGE_CASE_TEXTS,
        *(prose(n, n) for n in range(40)),
        "a " * 31,
        "a " * 32,
        "x" * 3000,
    ]
    chunks_df = tokenize_and_chunk(
        numbered(*texts), resolve_tokenizer_path(name), 0, 32, word_by_word=word_by_word
    )
    # Use small batches so that later ones read most of their words from the worker's cache.
    with scoped_settings(
        chunks_df.sparkSession, {"spark.sql.execution.arrow.maxRecordsPerBatch": 2}
    ):
        packed_df = pack_chunks(chunks_df, 32, shard_pieces=50)
    sequences = dict(
        collect_tuples(assemble_sequences(packed_df), "sequence_id", "ids")
    )
    restored = [b""] * len(texts)
    for row in collect_dicts(packed_df):
        assert 4 * row["start"] == 4 * 32 * row["piece"] == len(restored[row["doc_id"]])
        ids = sequences[row["sequence_id"]][4 * row["offset"] :]
        restored[row["doc_id"]] += ids[: 4 * row["length"]]
    assert restored == encode_unchunked(name, texts)
    assert sum(map(len, sequences.values())) == sum(map(len, restored))
    assert max(map(len, sequences.values())) == 4 * 32


def test_distributes_duplicate_rows_across_shards(spark):
    chunks_df = spark.range(3000).selectExpr(
        "if(id % 3 = 0, 0, id) doc_id", "1 + doc_id % 9 length"
    )
    packed_rows = collect_tuples(
        pack_chunks(chunks_df, 10, shard_pieces=100), "sequence_id", "offset"
    )
    assert len(set(packed_rows)) == 3000
    assert (
        max(Counter(sequence_id >> 32 for sequence_id, _ in packed_rows).values()) < 150
    )


@pytest.mark.parametrize("length", [None, 0, 11])
def test_rejects_invalid_chunk_length(frame, length):
    with pytest.raises(SettingsError):
        pack_chunks(frame("length int", (3,), (length,)), 10)


def test_report_has_correct_checksums_and_minimal_padding(spark, small_dir):
    doc_ids, texts = zip(
        *collect_tuples(plans.documents(spark, small_dir), "doc_id", "text")
    )
    encoded_docs = dict(zip(doc_ids, encode_unchunked(plans.TOKENIZER, texts)))
    chunks = collect_dicts(plans.packed_sequences(spark, small_dir))
    for row in chunks:
        chunk_bytes = encoded_docs[row["doc_id"]][4 * row["start"] :][: 4 * 2048]
        assert (row["length"], row["ids_crc32"]) == (
            len(chunk_bytes) // 4,
            zlib.crc32(chunk_bytes),
        )
    min_sequences = sum(map(len, encoded_docs.values())) / 4 / 2048
    assert (
        min_sequences <= len({row["sequence_id"] for row in chunks}) < min_sequences + 2
    )
