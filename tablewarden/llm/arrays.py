"""Operations on ragged arrays stored as flat values and offsets, such as the words of many texts.

`offsets` has one more entry than there are groups: group i is `offsets[i]:offsets[i + 1]`.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert group sizes to offsets."""
    return np.concatenate(([0], np.cumsum(sizes, dtype=np.int64)))


def find_group_indices(positions: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the index of the group that contains each position."""
    return np.searchsorted(offsets, positions, side="right") - 1


def reduce_by_group(
    ufunc: np.ufunc, values: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Reduce each group's values with a `ufunc` such as `np.add`. Empty groups yield 0."""
    non_empty = offsets[:-1] < offsets[1:]
    reduced = ufunc.reduceat(values, offsets[:-1][non_empty])
    result = np.zeros(len(non_empty), reduced.dtype)
    result[non_empty] = reduced
    return result


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and sizes."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)


def range_coverage_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Return a boolean mask of length `size` marking positions covered by at least one range."""
    deltas = np.bincount(starts, minlength=size + 1) - np.bincount(
        ends, minlength=size + 1
    )
    return np.cumsum(deltas[:size]) > 0


def find_runs(flags: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the starts and ends of the maximal runs of true `flags` within each group."""
    continues_run = np.zeros(len(flags) + 1, bool)
    continues_run[1:-1] = flags[:-1] & flags[1:]
    continues_run[offsets] = False
    return (
        np.flatnonzero(flags & ~continues_run[:-1]),
        np.flatnonzero(flags & ~continues_run[1:]) + 1,
    )


def first_occurrences_mask(sorted_values: np.ndarray, max_count: int = 1) -> np.ndarray:
    """Return a mask of the first `max_count` occurrences of each value in a sorted array."""
    mask = np.ones(len(sorted_values), bool)
    mask[max_count:] = sorted_values[max_count:] != sorted_values[:-max_count]
    return mask


def iter_batch_slices(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield consecutive slices whose `sizes` sum to at most `limit`.

    An entry larger than `limit` gets its own slice.
    """
    offsets, start = sizes_to_offsets(sizes), 0
    while start < len(sizes):
        end = max(int(find_group_indices(offsets[start] + limit, offsets)), start + 1)
        yield slice(start, end)
        start = end


def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    """Combine equal-length columns into an Arrow struct array."""
    columns = [
        array if isinstance(array, pa.Array) else pa.array(array)
        for array in fields.values()
    ]
    return pa.StructArray.from_arrays(columns, list(fields))


def to_list_array(
    group_ids: np.ndarray, num_groups: int, values: np.ndarray | pa.Array
) -> pa.ListArray:
    """Build an Arrow list array with one list per group, from `values` sorted by `group_ids`."""
    offsets = np.searchsorted(
        group_ids, np.arange(num_groups + 1, dtype=group_ids.dtype)
    )
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)
