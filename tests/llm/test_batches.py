"""Tests for the Arrow batch helpers."""

from itertools import pairwise

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from millrace.llm.batches import (
    Words,
    sizes_to_offsets,
    pack,
    sum_segments,
    iter_slices,
    unpack,
)
from tests.llm.texts import split

texts = st.lists(st.text("ab é😀\n\x0b\xa0"))
runs = st.lists(st.lists(st.integers(0, 1000)))


@settings(deadline=None)
@given(texts, st.integers(1, 20))
def test_word_tokenization_is_independent_of_slice_size(texts, slice_size):
    actual = []
    for offset, text_slice in iter_slices(pa.array(texts, pa.string()), slice_size):
        assert offset == len(actual)
        words = Words.of(text_slice)
        phrases = words.phrases(words.bounds[:-1], words.bounds[1:])
        actual += [
            phrase.decode() if n else "" for phrase, n in zip(phrases, words.counts())
        ]
    assert actual == [" ".join(split(text)) for text in texts]


@settings(deadline=None)
@given(runs)
def test_segments_sum_correctly_and_round_trip_through_pack_and_slice(segments):
    values, offsets = np.array(sum(segments, []), np.uint32), sizes_to_offsets(
        [len(segment) for segment in segments]
    )
    assert sum_segments(values, offsets).tolist() == [
        sum(segment) for segment in segments
    ]
    values, offsets = unpack(pack(values, offsets)[1:], np.uint32)
    assert [values[start:end].tolist() for start, end in pairwise(offsets)] == segments[
        1:
    ]
