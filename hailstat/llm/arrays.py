"""Small NumPy and Arrow helpers for work inside a task."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Text is worked on in chunks of this size, which bounds the memory of a Python worker.
CHUNK_BYTES = 2 << 20


def chunk_slices(texts: pa.Array, max_bytes: int = CHUNK_BYTES) -> Iterator[slice]:
    """Cut `texts` into stretches of at most `max_bytes`; a longer text stands alone."""
    before = lengths_to_offsets(pc.binary_length(texts).fill_null(0).to_numpy() + 1)
    start = 0
    while start < len(texts):
        stop = max(
            start + 1,
            int(np.searchsorted(before, before[start] + max_bytes, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def chunk_text_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cut record batches into `chunks` by their column `text`."""
    for batch in batches:
        yield from (batch[part] for part in chunk_slices(batch["text"]))


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where consecutive stretches of these lengths begin, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def segment_ids(lengths: np.ndarray) -> np.ndarray:
    """For each element of consecutive stretches of these lengths, the number of its stretch."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The integers from each start on, `lengths` of them, one range after the other."""
    bounds = lengths_to_offsets(lengths)
    return np.repeat(starts - bounds[:-1], lengths) + np.arange(bounds[-1])


def range_mask(size: int, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Flag those of `size` places that lie in any of the ranges, which may overlap."""
    steps = np.bincount(starts, minlength=size + 1) - np.bincount(
        ends, minlength=size + 1
    )
    return np.cumsum(steps[:size]) > 0


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Flag the first row, and each that differs from the one before it in any column."""
    heads = np.ones(len(columns[0]), bool)
    heads[1:] = np.logical_or.reduce([column[1:] != column[:-1] for column in columns])
    return heads


def distinct(values: np.ndarray) -> np.ndarray:
    """The sorted distinct values; for integers, sorting beats the hash table of `np.unique`."""
    values = np.sort(values)
    return values[run_start_mask(values)]


def mix64(values: np.ndarray) -> np.ndarray:
    """Map unsigned 64-bit integers one to one onto random-looking ones (SplitMix64's finalizer)."""
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)


def to_list_array(bounds: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    """Cut `values` into Arrow lists at `bounds`."""
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), values)


def list_lengths(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """The lengths of Arrow lists, with 0 for null."""
    return pc.list_value_length(lists).fill_null(0).to_numpy()


def to_binary_array(bounds: np.ndarray, data: np.ndarray) -> pa.LargeBinaryArray:
    """Cut the memory of `data` into Arrow binaries at the element numbers `bounds`."""
    buffers = [
        None,
        pa.py_buffer(bounds.astype(np.int64) * data.itemsize),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, buffers)


def from_binary_array(
    values: pa.Array, dtype: np.dtype | str = "u1"
) -> tuple[np.ndarray, np.ndarray]:
    """The reverse of `as_binaries`, for Arrow strings or binaries without nulls."""
    values = values.cast(pa.large_binary())
    bounds = np.frombuffer(
        values.buffers()[1], np.int64, len(values) + 1, 8 * values.offset
    )
    data = memoryview(values.buffers()[2] or b"")[bounds[0] : bounds[-1]]
    return (bounds - bounds[0]) // np.dtype(dtype).itemsize, np.frombuffer(data, dtype)
