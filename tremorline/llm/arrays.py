"""Moving between Arrow columns and flat NumPy arrays inside tasks.

A ragged array is held as its values and `offsets`: row i has the values from offsets[i] up to offsets[i + 1].
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# NumPy needs dozens of bytes of working memory per byte of text. This much text keeps that near the CPU's cache.
SLICE_BYTES = 256 * 2**10
_ROW_OVERHEAD_BYTES = 64


def slice_by_bytes(texts: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Cut a column into runs of rows that hold at most `max_bytes`, or a single longer text."""
    ends = lengths_to_offsets(
        pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64)
        + _ROW_OVERHEAD_BYTES
    )
    start = 0
    while start < len(texts):
        stop = max(
            start + 1,
            int(np.searchsorted(ends, ends[start] + max_bytes, side="right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def in_slices(
    function: Callable[..., pa.Array],
    texts: pa.Array,
    *others: pa.Array,
    max_bytes: int = SLICE_BYTES
) -> pa.Array:
    """Apply a function of a text column and further columns to one slice of their rows at a time."""
    runs = list(slice_by_bytes(texts, max_bytes)) or [slice(0, 0)]
    return pa.concat_arrays(
        [function(texts[rows], *(column[rows] for column in others)) for rows in runs]
    )


def to_utf8_buffer(
    texts: pa.Array, terminator: str = ""
) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts end to end, each followed by `terminator`, and their offsets. Null is empty."""
    filled = texts.fill_null("").cast(pa.large_binary())
    if terminator:
        ending, nothing = pa.array([terminator, ""], pa.large_binary())
        filled = pc.binary_join_element_wise(filled, ending, nothing)
    _, offset_buffer, data = filled.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[
        filled.offset : filled.offset + len(filled) + 1
    ]
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def to_ragged_array(lists: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The values and offsets of a column of lists of numbers. Null is empty."""
    return lists.flatten().to_numpy(zero_copy_only=False), lengths_to_offsets(
        lists.value_lengths().fill_null(0).to_numpy()
    )


def list_column(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def binary_column(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64)),
        pa.py_buffer(np.ascontiguousarray(data)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def struct_column(**fields: np.ndarray | pa.Array) -> pa.Array:
    return pa.StructArray.from_arrays(list(fields.values()), names=list(fields))


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """The running totals of `lengths`, beginning with 0."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:], dtype=np.int64)
    return offsets


def offsets_to_row_indices(offsets: np.ndarray) -> np.ndarray:
    """The row of each value of a ragged array."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """The integers of several ranges, one range after the other."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Whether each value differs from the one before it."""
    is_start = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_start[1:])
    return is_start


def value_counts_per_row(
    values: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each row's distinct values in ascending order, how often each occurs there, and their offsets."""
    ordered = values.copy()
    for start, stop in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
        ordered[start:stop].sort()
    is_first = run_start_mask(ordered)
    is_first[offsets[offsets < len(ordered)]] = True
    firsts = np.flatnonzero(is_first)
    return (
        ordered[firsts],
        np.diff(firsts, append=len(ordered)),
        np.searchsorted(firsts, offsets),
    )
