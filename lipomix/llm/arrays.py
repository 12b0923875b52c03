"""NumPy helpers to view, split and hash Arrow data without creating a Python object per value."""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 mixing function to 64-bit values."""
    mixed = values.astype(np.uint64)
    mixed += GOLDEN_GAMMA
    for shift, multiplier in zip((30, 27), _MULTIPLIERS, strict=True):
        mixed ^= mixed >> shift
        mixed *= multiplier
    mixed ^= mixed >> 31
    return mixed


def lengths_to_offsets(lengths: np.ndarray | list[int]) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the total length."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the segment that each element belongs to."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by ``starts`` and ``lengths``."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a mask of the first element in each run of equal values."""
    mask = np.ones(len(values), bool)
    mask[1:] = values[1:] != values[:-1]
    return mask


def sorted_distinct(values: np.ndarray) -> np.ndarray:
    sorted_values = np.sort(values)
    return sorted_values[run_start_mask(sorted_values)]


def byte_view(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the data bytes and value offsets of a string or binary array."""
    large_values = values.cast(pa.large_binary())
    _, offsets, data = large_values.buffers()
    offsets = np.frombuffer(
        offsets, np.int64, len(large_values) + 1, large_values.offset * 8
    )
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def list_view(lists: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened values and list offsets of a list array."""
    if isinstance(lists, pa.ChunkedArray):
        lists = lists.combine_chunks()
    lengths = lists.value_lengths().fill_null(0).to_numpy()
    return lists.flatten().to_numpy(zero_copy_only=False), lengths_to_offsets(lengths)


def list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Pack each numeric segment into one binary value, which Spark treats as opaque bytes."""
    buffers = [None, pa.py_buffer(offsets * values.itemsize), pa.py_buffer(values)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def slice_by_bytes(values: pa.Array, max_bytes: int) -> Iterator[slice]:
    """Split a string or binary array into slices that exceed ``max_bytes`` by at most one value."""
    starts = np.flatnonzero(
        run_start_mask(byte_view(values)[1][:-1] // max_bytes)
    ).tolist()
    return map(slice, starts, [*starts[1:], len(values)])


def split_batches(
    batches: Iterable[pa.RecordBatch], max_bytes: int, column: str = "text"
) -> Iterator[pa.RecordBatch]:
    """Split batches by the byte size of ``column`` to bound the size of derived arrays."""
    for batch in batches:
        for rows in slice_by_bytes(batch[column], max_bytes):
            yield batch[rows]


def code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), "<u4")


class Words(NamedTuple):
    """Words in a batch of texts, delimited by ASCII whitespace (space and U+0009 to U+000D).

    Word ``i`` is ``data[starts[i]:stops[i]]``; the words of text ``t`` start at ``offsets[t]``.
    """

    data: np.ndarray
    starts: np.ndarray
    stops: np.ndarray
    offsets: np.ndarray


def split_words(texts: pa.Array) -> Words:
    data, bounds = byte_view(texts)
    is_word_byte = (data != 0x20) & ((data < 0x09) | (data > 0x0D))
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = is_word_byte[:-1] & is_word_byte[1:]
    continues_word[bounds] = False
    starts = np.flatnonzero(is_word_byte & ~continues_word[:-1])
    stops = np.flatnonzero(is_word_byte & ~continues_word[1:]) + 1
    return Words(data, starts, stops, np.searchsorted(starts, bounds))


def word_hashes(words: Words) -> np.ndarray:
    """Compute a 64-bit hash over all bytes of each word, in 8-byte blocks."""
    padded = np.concatenate([words.data, np.zeros(8, np.uint8)])
    uint64_view = np.ndarray(len(words.data), "<u8", padded, strides=(1,))
    block_offsets = lengths_to_offsets((words.stops - words.starts + 7) >> 3)
    word_idx = offsets_to_segment_ids(block_offsets)
    positions = (words.starts - 8 * block_offsets[:-1])[word_idx] + np.arange(
        0, 8 * len(word_idx), 8
    )
    remaining = (words.stops[word_idx] - positions).view(np.uint64)
    blocks = uint64_view[positions] << (64 - 8 * np.minimum(remaining, 8))
    return np.add.reduceat(
        mix64(blocks ^ (remaining * GOLDEN_GAMMA)), block_offsets[:-1]
    )


def window_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """Hash each sliding window of ``length`` hashes by repeatedly doubling the window size."""
    width = 1
    while width < length:
        step = min(width, length - width)
        hashes = mix64(hashes[:-step] * GOLDEN_GAMMA + hashes[step:])
        width += step
    return hashes
