"""Helpers for processing Arrow batches in Spark tasks."""

from collections.abc import Callable, Iterator, Sequence
from itertools import chain, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

# Bytes of text a task processes at a time. Work done per distinct word benefits from larger slices.
SLICE_BYTES = 4 << 20
LARGE_SLICE_BYTES = 32 << 20

_WINDOW_BATCH_SIZE = 1 << 16


def map_text_batches(
    text: Column | str,
    batch_fn: Callable[[pa.Array], Sequence[np.ndarray | pa.Array]],
    fields: dict[str, str],
    slice_bytes: int = SLICE_BYTES,
) -> Column:
    """Apply ``batch_fn`` to arrays of texts, returning a struct of the given fields and types."""

    def apply(texts: pa.Array) -> pa.Array:
        parts = [
            batch_fn(part) for _, part in iter_slices(texts.fill_null(""), slice_bytes)
        ]
        return pa.concat_arrays(
            [pa.StructArray.from_arrays(part, list(fields)) for part in parts]
        )

    schema = ", ".join(f"{name} {data_type}" for name, data_type in fields.items())
    return arrow_udf(apply, schema)(text)


def sizes_to_offsets(sizes: np.ndarray | Sequence[int]) -> np.ndarray:
    """Convert segment sizes to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def iter_chunk_ranges(
    offsets: np.ndarray, chunk_size: int
) -> Iterator[tuple[int, int]]:
    """Return ranges of whole segments, each exceeding ``chunk_size`` by at most one segment."""
    starts = np.flatnonzero(np.diff(offsets[:-1] // chunk_size, prepend=-1))
    return pairwise([*starts.tolist(), len(offsets) - 1])


def iter_slices(texts: pa.Array, size: int) -> Iterator[tuple[int, pa.Array]]:
    """Yield ``(start index, slice)`` for consecutive slices of about ``size`` bytes."""
    for start, stop in iter_chunk_ranges(
        sizes_to_offsets(pc.binary_length(texts).to_numpy()), size
    ):
        yield start, texts[start:stop]


def sum_segments(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each segment of ``values``. An empty segment sums to zero."""
    non_empty = np.diff(offsets) > 0
    sums = np.zeros(len(non_empty), np.result_type(values, np.int64))
    sums[non_empty] = np.add.reduceat(values, offsets[:-1][non_empty], dtype=sums.dtype)
    return sums


def pack(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack each segment of ``values`` into one binary value, which is opaque to Spark."""
    byte_offsets = pa.array(offsets * values.itemsize, pa.int32()).buffers()[1]
    data = pa.py_buffer(np.ascontiguousarray(values).view(np.uint8))
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, byte_offsets, data]
    )


def unpack(column: pa.Array | pa.ChunkedArray, dtype) -> tuple[np.ndarray, np.ndarray]:
    """Return the values and offsets of a packed column. Strings are unpacked as their bytes."""
    column = column.cast(pa.large_binary())
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        column.offset : column.offset + len(column) + 1
    ]
    values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]].view(dtype)
    return values, (offsets - offsets[0]) // values.itemsize


class Words(NamedTuple):
    """The words of several texts in one flat array. Text ``i`` starts at offset ``bounds[i]``."""

    flat: pa.Array
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        word_lists = pc.ascii_split_whitespace(texts.cast(pa.string()))
        flat = word_lists.flatten()
        offsets = word_lists.offsets.to_numpy().astype(np.int64)
        empty = pc.binary_length(flat).to_numpy() == 0
        if not empty.any():
            return cls(flat, offsets)
        return cls(
            flat.filter(~empty),
            offsets - np.searchsorted(np.flatnonzero(empty), offsets),
        )

    def counts(self) -> np.ndarray:
        """Return the word count of each text."""
        return np.diff(self.bounds)

    def distinct(self) -> tuple[pa.Array, np.ndarray, np.ndarray]:
        """Dictionary-encode the words, returning the dictionary, indices and text offsets."""
        encoded = self.flat.dictionary_encode()
        return encoded.dictionary, encoded.indices.to_numpy(), self.bounds

    def leading(self, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the flat indices and text indices of each text's first ``counts`` words."""
        text_idx = np.repeat(np.arange(len(counts)), counts)
        return (
            np.arange(len(text_idx))
            + (self.bounds - sizes_to_offsets(counts))[text_idx],
            text_idx,
        )

    def phrases(self, starts: np.ndarray, stops: np.ndarray) -> Iterator[bytes]:
        """Return the words of each ``[start, stop)`` range as space-separated UTF-8 bytes."""
        data, offsets = unpack(
            pc.binary_join_element_wise(self.flat, "", " "), np.uint8
        )
        get_slice = data.tobytes().__getitem__

        def iter_batch(batch_start: int) -> Iterator[bytes]:
            batch = slice(batch_start, batch_start + _WINDOW_BATCH_SIZE)
            byte_starts = offsets[starts[batch]]
            byte_stops = offsets[stops[batch]] - 1
            return map(get_slice, map(slice, byte_starts.tolist(), byte_stops.tolist()))

        return chain.from_iterable(
            map(iter_batch, range(0, len(starts), _WINDOW_BATCH_SIZE))
        )
