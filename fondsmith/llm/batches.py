"""Views of Arrow batches as flat NumPy arrays with offsets."""

from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BATCH_BYTES = 2 << 20


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the final end offset."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def to_byte_buffer(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of a string or binary array's bytes, and the value offsets."""
    values = values.cast(pa.large_binary())
    _, offset_buffer, data = values.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array from flat values and offsets, without copying the values."""
    buffers = [None, pa.py_buffer(offsets * values.itemsize), pa.py_buffer(values)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def to_int_list_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an `array<int>` column from flat values and offsets."""
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values.astype(np.int32))


def row_lists(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to a list array with one list per row."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def slice_by_size(offsets: np.ndarray, target_size: int) -> Iterator[slice]:
    """Group adjacent segments into slices.

    A slice may exceed `target_size`, but by less than the length of its last segment.
    """
    starts = np.flatnonzero(np.diff(offsets[:-1] // target_size, prepend=-1))
    return (slice(*bounds) for bounds in pairwise([*starts.tolist(), len(offsets) - 1]))


def split_batch(texts: pa.Array) -> Iterator[slice]:
    """Split a batch at text boundaries into slices of about `BATCH_BYTES`."""
    return slice_by_size(to_byte_buffer(texts)[1], BATCH_BYTES)


class Words(NamedTuple):
    """Dictionary-encoded words of a text batch, so per-word values are computed only once.

    Attributes:
        distinct: The unique words.
        word: Index into `distinct` for each word occurrence, in reading order.
        text: Index of the source text for each word occurrence, in reading order.
    """

    distinct: pa.Array
    word: np.ndarray
    text: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        # Trim trailing whitespace, or the splitter reads past the text and may leave it on a word.
        word_lists = pc.utf8_split_whitespace(pc.utf8_rtrim_whitespace(texts))
        encoded = word_lists.flatten().dictionary_encode()
        word_idx = encoded.indices.to_numpy()
        text_idx = pc.list_parent_indices(word_lists).to_numpy()
        non_empty = pc.binary_length(encoded.dictionary).to_numpy()[word_idx] > 0
        return cls(encoded.dictionary, word_idx[non_empty], text_idx[non_empty])

    def once_per_text(self) -> "Words":
        """Deduplicate words within each text. Reading order is not preserved."""
        keys = np.sort(self.text << 32 | self.word)
        keys = keys[np.diff(keys, prepend=-1) > 0]
        return Words(self.distinct, keys & 0xFFFFFFFF, keys >> 32)
