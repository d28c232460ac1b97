"""Helpers for vectorized processing of Arrow list columns as flat NumPy arrays with offsets."""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

ArrowColumn = pa.Array | pa.ChunkedArray


def coalesce_batches(
    batches: Iterable[pa.RecordBatch],
    target_size: int,
    size_fn: Callable[[pa.RecordBatch], int] = len,
) -> Iterator[pa.Table]:
    """Buffer consecutive batches and yield a table whenever ``target_size`` is reached. The last may be smaller."""
    buffer, buffered_size = [], 0
    for batch in filter(len, batches):
        buffer.append(batch)
        buffered_size += size_fn(batch)
        if buffered_size >= target_size:
            yield pa.Table.from_batches(buffer)
            buffer, buffered_size = [], 0
    if buffer:
        yield pa.Table.from_batches(buffer)


def flatten_values(lists: ArrowColumn) -> np.ndarray:
    """Flatten a list column into a NumPy array in row order."""
    return pc.list_flatten(lists).to_numpy(zero_copy_only=False)


def flatten_fields(lists: ArrowColumn, *field_names: str) -> list[np.ndarray]:
    """Flatten a list-of-structs column into one NumPy array per requested field."""
    elements = pc.list_flatten(lists)
    return [
        pc.struct_field(elements, name).to_numpy(zero_copy_only=False)
        for name in field_names
    ]


def list_lengths(lists: ArrowColumn) -> np.ndarray:
    """Return the length of each list, or 0 for null lists."""
    return pc.list_value_length(lists).fill_null(0).to_numpy().astype(np.int64)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return each row's start offset in the flattened values, followed by the total length."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def to_list_array(lengths: np.ndarray, values: np.ndarray) -> pa.ListArray:
    """Split flat values into lists of the given lengths."""
    return pa.ListArray.from_arrays(
        lengths_to_offsets(lengths).astype(np.int32), values
    )


def lists_to_matrix(lists: ArrowColumn, n_cols: int) -> np.ndarray:
    """Convert equal-length lists to the rows of a matrix. Null elements become NaN."""
    return flatten_values(lists).reshape(len(lists), n_cols)


def matrix_to_lists(matrix: np.ndarray) -> pa.ListArray:
    """Convert the rows of a matrix to a list column."""
    return to_list_array(np.full(len(matrix), matrix.shape[1]), matrix.ravel())


def spans(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the index ranges ``[start, start + length)``."""
    offsets = lengths_to_offsets(lengths)
    indices = np.repeat(starts - offsets[:-1], lengths)
    indices += np.arange(offsets[-1])
    return indices


def slice_by_budget(costs: np.ndarray, budget: int) -> Iterator[slice]:
    """Yield consecutive slices with a total cost of at most ``budget``. An element over budget gets its own slice."""
    prefix_sums = lengths_to_offsets(costs)
    start = 0
    while start < len(costs):
        stop = max(
            start + 1,
            int(np.searchsorted(prefix_sums, prefix_sums[start] + budget, side="right"))
            - 1,
        )
        yield slice(start, stop)
        start = stop


def find_equal_runs(sorted_values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run of consecutive equal values."""
    is_run_start = np.ones(len(sorted_values), dtype=bool)
    is_run_start[1:] = sorted_values[1:] != sorted_values[:-1]
    starts = np.flatnonzero(is_run_start)
    return starts, np.diff(starts, append=len(sorted_values))


def numbered(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted unique ids and inverse indices. Dictionary encoding avoids sorting the full array."""
    encoded = pa.array(ids).dictionary_encode()
    unique_ids, inverse = np.unique(encoded.dictionary.to_numpy(), return_inverse=True)
    return unique_ids, inverse[encoded.indices.to_numpy()]


def find_in_sorted(
    sorted_values: np.ndarray, targets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Binary-search a sorted array, returning each target's index and a mask of which targets were found."""
    if not len(sorted_values):
        return np.zeros(targets.shape, dtype=np.int64), np.zeros(
            targets.shape, dtype=bool
        )
    indices = np.minimum(
        np.searchsorted(sorted_values, targets), len(sorted_values) - 1
    )
    return indices, sorted_values[indices] == targets
