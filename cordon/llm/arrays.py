"""NumPy helpers for ragged data within a task: many short sequences concatenated into one flat array."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

GOLDEN_RATIO_64 = 0x9E3779B97F4A7C15
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash integers to 64 bits with the bijective SplitMix64 finalizer."""
    bits = values.astype(np.uint64, copy=False) + np.uint64(GOLDEN_RATIO_64)
    bits ^= bits >> 30
    bits *= np.uint64(0xBF58476D1CE4E5B9)
    bits ^= bits >> 27
    bits *= np.uint64(0x94D049BB133111EB)
    bits ^= bits >> 31
    return bits


def assign_buckets(hashes: np.ndarray, n_buckets: int) -> np.ndarray:
    """Map 64-bit hashes uniformly to ``range(n_buckets)`` using their upper 32 bits."""
    return (((hashes >> 32) * np.uint64(n_buckets)) >> 32).astype(
        np.min_scalar_type(n_buckets)
    )


def segment_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each segment, followed by the end offset of the last one."""
    offsets = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes, out=offsets[1:])
    return offsets


def segment_ids(sizes: np.ndarray) -> np.ndarray:
    """Return the segment index of each element."""
    return np.repeat(np.arange(len(sizes)), sizes)


def concat_ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + size)`` for each start and size."""
    offsets = segment_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def segment_sums(values: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Sum each segment, returning 0 for empty segments. For boolean input, count the true values."""
    non_empty = sizes > 0
    sums = np.zeros(
        (len(sizes), *values.shape[1:]),
        np.int64 if values.dtype == bool else values.dtype,
    )
    sums[non_empty] = np.add.reduceat(
        values, segment_offsets(sizes)[:-1][non_empty], dtype=sums.dtype
    )
    return sums


def split_by_weight(weights: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield slices of roughly equal weight. A slice may exceed ``limit`` by less than its last element's weight."""
    if len(weights):
        offsets = segment_offsets(weights)
        n_slices = max(1, -(-offsets[-1] // limit))
        starts = np.unique(
            np.searchsorted(offsets[:-1], np.arange(n_slices) * offsets[-1] // n_slices)
        ).tolist()
        yield from (
            slice(start, end)
            for start, end in zip(starts, [*starts[1:], len(weights)])
            if start < end
        )


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a mask marking the first element of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_run_start[1:])
    return is_run_start


def find_runs(is_run_start: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run, given a mask of run starts."""
    starts = np.flatnonzero(is_run_start)
    return starts, np.diff(starts, append=len(is_run_start))


def distinct(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the first index of each distinct non-negative key, in key order, and every key's zero-based dense rank."""
    index_bits = len(keys).bit_length()
    if int(keys.max(initial=0)).bit_length() + index_bits < 64:
        # np.sort is several times faster than np.argsort, so pack each key with its index when both fit in an int64.
        packed = np.sort(
            keys.astype(np.int64, copy=False) << index_bits | np.arange(len(keys))
        )
        order = packed & ((1 << index_bits) - 1)
        sorted_keys = packed >> index_bits
    else:
        order = np.argsort(keys)
        sorted_keys = keys[order]
    is_run_start = run_start_mask(sorted_keys)
    ranks = np.empty(len(keys), np.int64)
    ranks[order] = np.cumsum(is_run_start) - 1
    first_indices = np.full(np.count_nonzero(is_run_start), len(keys))
    np.minimum.at(first_indices, ranks, np.arange(len(keys)))
    return first_indices, ranks


def find_in_sorted(
    sorted_values: np.ndarray, keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Look up keys by binary search and return the indices of the matches in ``keys`` and in ``sorted_values``."""
    positions = np.searchsorted(sorted_values, keys)
    in_bounds = np.flatnonzero(positions < len(sorted_values))
    matches = in_bounds[sorted_values[positions[in_bounds]] == keys[in_bounds]]
    return matches, positions[matches]


def merge_intervals(
    groups: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Merge overlapping or adjacent intervals per group. ``starts`` must be sorted, and groups must not overlap."""
    max_ends = np.maximum.accumulate(ends)
    is_run_start = run_start_mask(groups)
    is_run_start[1:] |= starts[1:] > max_ends[:-1]
    run_starts, sizes = find_runs(is_run_start)
    return groups[run_starts], starts[run_starts], max_ends[run_starts + sizes - 1]


def interval_mask(size: int, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return a mask of length ``size`` marking the positions covered by the sorted, disjoint intervals."""
    edges = np.concatenate(([0], np.column_stack((starts, ends)).ravel(), [size]))
    return np.repeat((np.arange(len(edges) - 1) & 1).astype(bool), np.diff(edges))


def eight_byte_view(data: np.ndarray) -> np.ndarray:
    """Return the little-endian uint64 at each byte offset from 0 through ``len(data)``, zero-padded past the end."""
    padded = np.concatenate((data, np.zeros(8, np.uint8)))
    return np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return a 64-bit hash of all bytes in each ``data[start:end]``, reading eight bytes at a time."""
    chunks = eight_byte_view(data)
    sizes = ends - starts
    hashes = mix64(chunks[starts] & _LOW_BYTE_MASKS[np.minimum(sizes, 8)]) + sizes.view(
        np.uint64
    ) * np.uint64(GOLDEN_RATIO_64)
    long_spans = np.flatnonzero(sizes > 8)
    n_tail_chunks = (sizes[long_spans] - 1) >> 3
    span_ids = np.repeat(long_spans, n_tail_chunks)
    offsets = concat_ranges(1, n_tail_chunks) << 3
    tail_chunks = (
        chunks[starts[span_ids] + offsets]
        & _LOW_BYTE_MASKS[np.minimum(sizes[span_ids] - offsets, 8)]
    )
    np.add.at(hashes, span_ids, mix64(tail_chunks ^ mix64(offsets)))
    return hashes


def modular_powers(base: int, count: int) -> np.ndarray:
    """Return the first ``count`` powers of ``base`` modulo 2**64, starting at exponent 0."""
    factors = np.full(count, base, np.uint64)
    factors[:1] = 1
    return np.cumprod(factors, out=factors)


class PolynomialHash:
    """Rabin-Karp hash modulo 2**64 that uses prefix sums to hash any slice of a sequence in constant time."""

    def __init__(self, values: np.ndarray, base: int = GOLDEN_RATIO_64):
        self._prefix = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(modular_powers(base, len(values)) * values, out=self._prefix[1:])
        self._unshift = modular_powers(pow(base, -1, 2**64), len(values) + 1)

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return (self._prefix[ends] - self._prefix[starts]) * self._unshift[starts]

    def rolling(self, width: int) -> np.ndarray:
        """Return the hash of every sliding window of ``width`` values."""
        return (self._prefix[width:] - self._prefix[:-width]) * self._unshift[:-width]


def to_list_array(values: np.ndarray | pa.Array, sizes: np.ndarray) -> pa.Array:
    """Convert segments to an Arrow list array."""
    return pa.ListArray.from_arrays(
        pa.array(segment_offsets(sizes), pa.int32()), values
    )


def to_binary_array(data: np.ndarray, sizes: np.ndarray) -> pa.Array:
    """Convert byte segments to an Arrow binary array."""
    buffers = [
        None,
        pa.py_buffer(segment_offsets(sizes)),
        pa.py_buffer(np.ascontiguousarray(data)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(sizes), buffers).cast(
        pa.binary()
    )


def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    return pa.StructArray.from_arrays(list(fields.values()), names=list(fields))
