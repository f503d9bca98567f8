"""Merge sort for suffixes, using polynomial prefix hashes for comparisons.

Two suffixes are ordered by the byte after their longest common extension (LCE). Prefix sums give the hash of any
substring in constant time, so a binary search finds the LCE in a logarithmic number of steps. Comparisons within each
level of the merge sort are batched into vectorized array operations.
"""

from collections.abc import Callable

import numpy as np

from cordon.llm import arrays

Comparator = Callable[[np.ndarray, np.ndarray], np.ndarray]


class SuffixSorter:
    """Sorts selected suffixes of ``data``. Each has its own end offset, so none crosses into the next text."""

    def __init__(self, data: np.ndarray, base: int = arrays.GOLDEN_RATIO_64):
        self._data = np.append(data, np.uint8(0))
        self._eights = arrays.eight_byte_view(data)
        self._powers = arrays.modular_powers(base, len(data) + 1)
        self._prefix = np.zeros(len(data) + 1, np.uint64)
        np.multiply(self._powers[:-1], data, out=self._prefix[1:])
        np.cumsum(self._prefix, out=self._prefix)

    def sort(
        self, starts: np.ndarray, ends: np.ndarray, partitions: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the suffix array and LCP array of each partition, concatenated across partitions. The sort is stable.

        The order is verified by comparing adjacent suffixes byte by byte. If a hash collision made it incorrect, the
        sort is retried with exact comparisons. The first suffix of a partition has an LCP of 0.
        """
        partition_order = np.argsort(partitions, kind="stable")
        is_first = arrays.run_start_mask(partitions[partition_order])
        non_first_idx = np.flatnonzero(~is_first)
        sizes = ends - starts

        def compare(
            left: np.ndarray, right: np.ndarray, lce_fn: Callable
        ) -> tuple[np.ndarray, np.ndarray]:
            left_start = starts[left]
            right_start = starts[right]
            left_size = sizes[left]
            right_size = sizes[right]
            limit = np.minimum(left_size, right_size)
            lce = lce_fn(left_start, right_start, limit)
            byte_is_less = self._data[left_start + lce] < self._data[right_start + lce]
            return np.where(lce < limit, byte_is_less, left_size < right_size), lce

        lcp = np.zeros(len(starts), np.int64)
        for lce_fn in (self.hashed_extension, self.exact_extension):
            order = _merge_sort(
                partition_order,
                *arrays.find_runs(is_first),
                lambda a, b, fn=lce_fn: compare(a, b, fn)[0],
            )
            out_of_order, lcp[non_first_idx] = compare(
                order[non_first_idx], order[non_first_idx - 1], self.exact_extension
            )
            if not out_of_order.any():
                break
        return order, lcp

    def hashed_extension(
        self, left: np.ndarray, right: np.ndarray, limit: np.ndarray
    ) -> np.ndarray:
        """Compute the LCE of each pair of positions by comparing hashes, up to ``limit`` bytes."""
        prefix, lce = self._prefix, limit.copy()
        # Scaling each side by the other's power brings both substrings to the same degree.
        left_scale, right_scale = self._powers[right], self._powers[left]
        start_diff = prefix[left] * left_scale - prefix[right] * right_scale
        mismatch_idx = np.flatnonzero(
            prefix[left + limit] * left_scale - prefix[right + limit] * right_scale
            != start_diff
        )
        left, right, limit, left_scale, right_scale, start_diff = (
            values[mismatch_idx]
            for values in (left, right, limit, left_scale, right_scale, start_diff)
        )
        length = np.zeros(len(mismatch_idx), np.int64)
        for bit in reversed(range(int(limit.max(initial=0)).bit_length())):
            probe = np.minimum(length + (1 << bit), limit)
            length += (
                prefix[left + probe] * left_scale - prefix[right + probe] * right_scale
                == start_diff
            ) << bit
        lce[mismatch_idx] = length
        return lce

    def exact_extension(
        self, left: np.ndarray, right: np.ndarray, limit: np.ndarray
    ) -> np.ndarray:
        """Compute the exact LCE of each pair of positions by comparing bytes, up to ``limit`` bytes."""
        lce = np.zeros(len(limit), np.int64)
        active, offset = np.flatnonzero(limit), 0
        while len(active):
            diff_bits = (
                self._eights[left[active] + offset]
                ^ self._eights[right[active] + offset]
            )
            lce[active] += (
                np.bitwise_count(~diff_bits & (diff_bits - np.uint64(1))) >> 3
            )
            offset += 8
            active = active[(diff_bits == 0) & (limit[active] > offset)]
        return np.minimum(lce, limit)


def _merge_sort(
    items: np.ndarray, starts: np.ndarray, sizes: np.ndarray, less_than: Comparator
) -> np.ndarray:
    """Sort each segment of ``items`` bottom-up. Runs that are already in order cost one comparison."""
    items, width = items.copy(), 1
    while (unsorted := sizes > width).any():
        starts, sizes = starts[unsorted], sizes[unsorted]
        n_merges = (sizes + width - 1) // (2 * width)
        middle = np.repeat(starts, n_merges) + width * (
            2 * arrays.concat_ranges(0, n_merges) + 1
        )
        right_sizes = np.minimum(width, np.repeat(starts + sizes, n_merges) - middle)
        needs_merge = less_than(items[middle], items[middle - 1])
        if needs_merge.any():
            _merge(
                items, middle[needs_merge], width, right_sizes[needs_merge], less_than
            )
        width *= 2
    return items


def _merge(
    items: np.ndarray,
    middle: np.ndarray,
    width: int,
    right_sizes: np.ndarray,
    less_than: Comparator,
) -> None:
    """Merge, in place, the ``width`` items before each ``middle`` with the run that starts there.

    Insertion points are found for the middle item of each right run first, then for the remaining midpoints, and so on.
    Each binary search is bounded by the two nearest known insertion points, which keeps the merge linear.
    """
    base = arrays.segment_offsets(right_sizes + 2)[:-1]
    positions = np.empty(base[-1] + right_sizes[-1] + 2, np.int64)
    positions[base], positions[base + right_sizes + 1] = middle - width, middle
    for bit in reversed(range(width.bit_length())):
        stride = 1 << bit
        counts = (right_sizes + stride) // (2 * stride)
        run = arrays.segment_ids(counts)
        rank = stride * (2 * arrays.concat_ranges(0, counts) + 1)
        low = positions[base[run] + rank - stride]
        high = positions[base[run] + np.minimum(rank + stride, right_sizes[run] + 1)]
        positions[base[run] + rank] = _insertion_points(
            items, items[middle[run] + rank - 1], low, high, less_than
        )

    right_slots = positions[
        arrays.concat_ranges(base + 1, right_sizes)
    ] + arrays.concat_ranges(0, right_sizes)
    left_slots = arrays.interval_mask(len(items), middle - width, middle + right_sizes)
    left_slots[right_slots] = False
    left = items[arrays.interval_mask(len(items), middle - width, middle)]
    right = items[arrays.concat_ranges(middle, right_sizes)]
    items[left_slots], items[right_slots] = left, right


def _insertion_points(
    items: np.ndarray,
    new_items: np.ndarray,
    low: np.ndarray,
    high: np.ndarray,
    less_than: Comparator,
) -> np.ndarray:
    """Binary search the sorted ``items[low:high]`` for each new item's insertion point, after any equal items."""
    active = np.flatnonzero(low < high)
    while len(active):
        probe = (low[active] + high[active]) >> 1
        is_less = less_than(new_items[active], items[probe])
        high[active[is_less]], low[active[~is_less]] = (
            probe[is_less],
            probe[~is_less] + 1,
        )
        active = active[low[active] < high[active]]
    return low
