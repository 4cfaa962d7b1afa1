"""Small NumPy and Arrow helpers for code that runs on executors."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from cuadre.runtime import register_pickle_by_value

register_pickle_by_value(__name__)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the end offset of the last."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def list_lengths(lists: pa.Array) -> np.ndarray:
    return pc.list_value_length(lists).fill_null(0).to_numpy()


def to_list_array(values: pa.Array | np.ndarray, lengths: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        pa.array(lengths_to_offsets(lengths), pa.int32()), values
    )


def segment_sums(values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Sum each consecutive segment of integers; an empty segment sums to 0."""
    return np.diff(lengths_to_offsets(values)[lengths_to_offsets(lengths)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    return np.repeat(starts - lengths_to_offsets(lengths)[:-1], lengths) + np.arange(
        lengths.sum()
    )


def bounded_slices(sizes: np.ndarray, max_size: int) -> Iterator[slice]:
    """Yield row slices whose sizes sum to at most ``max_size``. An oversized row gets its own slice."""
    offsets = lengths_to_offsets(sizes)
    start = 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_size, side="right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def text_slices(texts: pa.Array, max_bytes: int) -> Iterator[slice]:
    """Split ``texts``, which must not contain nulls, into slices of at most ``max_bytes`` or one oversized text."""
    return bounded_slices(pc.binary_length(texts).to_numpy(), max_bytes)
