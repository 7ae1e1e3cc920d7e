"""Suffix merge sort that uses prefix hashes for logarithmic-time comparisons."""

from collections.abc import Callable

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from rollbook.llm.arrays import HASH_BASE, HASH_CHUNK_SIZE, expand_ranges, find_runs

# Longest common prefix (LCP) lengths of the suffixes at two arrays of positions, capped per pair.
Extension = Callable[[np.ndarray, np.ndarray, np.ndarray], np.ndarray]

# Element-wise "less than or equal" comparator over two arrays of items.
Comparison = Callable[[np.ndarray, np.ndarray], np.ndarray]

# Long merges are split into lanes of this many items, so that they can be vectorized across lanes.
LANE = 8


class SuffixSorter:
    """Sorts selected suffixes of a byte array."""

    def __init__(self, text: np.ndarray, depth: int, base: int = HASH_BASE):
        """Precompute prefix hashes. Suffixes are compared on at most `depth` bytes."""
        self.text = np.concatenate([text, np.zeros(depth + 1, np.uint8)])
        self.depth = depth
        self.powers = np.full(len(text) + 1, base, np.uint64).cumprod()
        self.prefixes = np.zeros(len(text) + 1, np.uint64)
        np.cumsum(self.powers[:-1] * text, out=self.prefixes[1:])

    def sort(
        self, starts: np.ndarray, lengths: np.ndarray, is_group_start: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Sort the suffixes, truncated to `lengths`, within the groups marked by `is_group_start`.

        Returns the sort order and each suffix's LCP length with its predecessor in the group.
        Both are verified against the raw bytes. If a hash collision has misplaced a suffix, the
        sort is retried without hashes.
        """

        def make_comparator(extension: Extension) -> Comparison:
            return lambda a, b: is_ordered(a, b, compute_lcp(extension, a, b))

        def compute_lcp(
            extension: Extension, a: np.ndarray, b: np.ndarray
        ) -> np.ndarray:
            return extension(starts[a], starts[b], np.minimum(lengths[a], lengths[b]))

        def is_ordered(a: np.ndarray, b: np.ndarray, lcp: np.ndarray) -> np.ndarray:
            is_smaller = self.text[starts[a] + lcp] < self.text[starts[b] + lcp]
            return (lcp == lengths[a]) | (is_smaller & (lcp < lengths[b]))

        successors = np.flatnonzero(~is_group_start)
        lcp_array = np.zeros(len(starts), np.int64)
        for extension in (self.hashed_extension, self.literal_extension):
            order = merge_sort(make_comparator(extension), is_group_start)
            previous = order[successors - 1]
            current = order[successors]
            lcp_array[successors] = compute_lcp(
                self.literal_extension, previous, current
            )
            if is_ordered(previous, current, lcp_array[successors]).all():
                break
        return order, lcp_array

    def hashed_extension(
        self, a: np.ndarray, b: np.ndarray, limit: np.ndarray
    ) -> np.ndarray:
        """Binary search for the longest prefixes with equal hashes."""
        prefix_a = self.prefixes[a]
        prefix_b = self.prefixes[b]
        power_a, power_b = self.powers[a], self.powers[b]
        lcp = np.zeros(len(a), np.int64)
        for bit in reversed(range(self.depth.bit_length())):
            probe = np.minimum(lcp + (1 << bit), limit)
            # Each sum is scaled by its own position's power, so cross-multiply to compare them.
            hash_a = (self.prefixes[a + probe] - prefix_a) * power_b
            hash_b = (self.prefixes[b + probe] - prefix_b) * power_a
            lcp = np.where(hash_a == hash_b, probe, lcp)
        return lcp

    def literal_extension(
        self, a: np.ndarray, b: np.ndarray, limit: np.ndarray
    ) -> np.ndarray:
        suffixes = sliding_window_view(self.text, self.depth + 1)
        lcp = np.empty(len(a), np.int64)
        for start in range(0, len(a), HASH_CHUNK_SIZE):
            chunk = slice(start, start + HASH_CHUNK_SIZE)
            mismatches = suffixes[a[chunk]] != suffixes[b[chunk]]
            mismatches[:, -1] = True
            lcp[chunk] = mismatches.argmax(axis=1)
        return np.minimum(lcp, limit)


def merge_sort(comparator: Comparison, is_group_start: np.ndarray) -> np.ndarray:
    """Return the stable sort order within each group, merging all groups bottom-up."""
    order = np.arange(len(is_group_start))
    starts, sizes = find_runs(is_group_start)
    width = 1
    while (unsorted := sizes > width).any():
        starts, sizes = starts[unsorted], sizes[unsorted]
        num_merges = (sizes + width - 1) // (2 * width)
        left = np.repeat(starts, num_merges) + 2 * width * expand_ranges(0, num_merges)
        end = np.minimum(left + 2 * width, np.repeat(starts + sizes, num_merges))
        order = _merge_runs(order, comparator, left, left + width, end)
        width *= 2
    return order


def _merge_runs(
    order: np.ndarray,
    comparator: Comparison,
    left: np.ndarray,
    middle: np.ndarray,
    end: np.ndarray,
) -> np.ndarray:
    """Merge each sorted run `left:middle` with the adjacent run `middle:end`."""
    num_lanes = -(-(end - left) // LANE)
    lane_offsets = LANE * expand_ranges(0, num_lanes)
    left, middle, end = (np.repeat(bound, num_lanes) for bound in (left, middle, end))

    # For each lane, binary search for how many of the preceding items come from the left run.
    low = np.maximum(0, lane_offsets - (end - middle))
    high = np.minimum(lane_offsets, middle - left)
    while len(active := np.flatnonzero(low < high)):
        probe = (low[active] + high[active]) // 2
        right_index = middle[active] + lane_offsets[active] - probe - 1
        go_higher = comparator(order[left[active] + probe], order[right_index])
        low[active[go_higher]], high[active[~go_higher]] = (
            probe[go_higher] + 1,
            probe[~go_higher],
        )

    merged = order.copy()
    i, j = left + low, middle + lane_offsets - low
    for _ in range(LANE):
        from_left = j == end
        to_compare = np.flatnonzero((i < middle) & ~from_left)
        if len(to_compare):
            from_left[to_compare] = comparator(
                order[i[to_compare]], order[j[to_compare]]
            )
        merged[i + j - middle] = order[np.where(from_left, i, j)]
        i, j = i + from_left, j + ~from_left
        unfinished = (i < middle) | (j < end)
        i, j, middle, end = (
            i[unfinished],
            j[unfinished],
            middle[unfinished],
            end[unfinished],
        )
    return merged
