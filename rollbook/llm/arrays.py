"""Array idioms and hashes that tasks share."""

import numpy as np

# An odd multiplier for polynomial hashes modulo 2**64, and the two of the SplitMix64 finalizer.
HASH_BASE = 0x9E3779B97F4A7C15
HASH_MIX_MULTIPLIERS = (0xBF58476D1CE4E5B9, 0x94D049BB133111EB)

# Passes over this many 64-bit values stay in the processor's cache.
HASH_CHUNK_SIZE = 1 << 15


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where consecutive parts of these lengths start, and where the last one ends."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def expand_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """The positions of several ranges, one range after the other."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def changes(values: np.ndarray) -> np.ndarray:
    """Whether each value differs from the one before it. The first one does."""
    changed = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=changed[1:])
    return changed


def find_runs(opens: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The starts and lengths of the runs that begin wherever `opens` is true."""
    starts = np.flatnonzero(opens)
    return starts, np.diff(starts, append=len(opens))


def find_true_spans(flags: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The starts and ends of the maximal runs of true flags."""
    edges = np.flatnonzero(np.diff(flags, prepend=False, append=False))
    return edges[::2], edges[1::2]


def coverage_mask(size: int, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Which of `size` positions lie in one of the spans. These may overlap, in any order."""
    starts, ends = np.sort(starts), np.sort(ends)
    starts[1:] = np.maximum(starts[1:], ends[:-1])
    lengths = np.diff(np.column_stack([starts, ends]).ravel(), prepend=0, append=size)
    return np.repeat(np.arange(len(lengths)) % 2 == 1, lengths)


def find_part_indices(offsets: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """The number of the part that holds each position."""
    return np.searchsorted(offsets, positions, "right") - 1


def valid_window_mask(offsets: np.ndarray, width: int) -> np.ndarray:
    """For each position, whether a window that starts there ends within the same part."""
    starts = offsets[:-1]
    return coverage_mask(
        offsets[-1], starts, np.maximum(starts, offsets[1:] - width + 1)
    )


def mix(values: np.ndarray) -> np.ndarray:
    """A one-to-one scrambling of unsigned 64-bit values."""
    mixed = (values ^ (values >> 30)) * np.uint64(HASH_MIX_MULTIPLIERS[0])
    mixed ^= mixed >> 27
    mixed *= np.uint64(HASH_MIX_MULTIPLIERS[1])
    return mixed ^ (mixed >> 31)


def window_hashes(values: np.ndarray, width: int) -> np.ndarray:
    """A polynomial hash of the window at each position. Past the end, values count as zero."""
    single = np.zeros(len(values) + width, np.uint64)
    np.multiply(values, np.uint64(HASH_BASE), out=single[: len(values)])
    hashes, reach = single, 1
    for bit in f"{width:b}"[1:]:
        hashes = (
            hashes[:-reach] * np.uint64(pow(HASH_BASE, reach, 1 << 64)) + hashes[reach:]
        )
        reach *= 2
        if bit == "1":
            hashes = hashes[:-1] * np.uint64(HASH_BASE) + single[reach:]
            reach += 1
    return hashes[: len(values)]


def string_hashes(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """A 64-bit hash of each non-empty range of the bytes."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    eight_bytes = np.ndarray(len(data) + 1, "<u8", padded, strides=1)

    def chunk(positions: np.ndarray, left: np.ndarray) -> np.ndarray:
        unused_bits = (64 - 8 * np.minimum(left, 8)).view(np.uint64)
        return mix(
            (eight_bytes[positions] << unused_bits)
            + left.view(np.uint64) * np.uint64(HASH_BASE)
        )

    hashes = chunk(starts, lengths)
    long = np.flatnonzero(lengths > 8)
    further = (lengths[long] - 1) // 8
    owners = np.repeat(long, further)
    skipped = 8 * expand_ranges(1, further)
    np.add.at(
        hashes, owners, chunk(starts[owners] + skipped, lengths[owners] - skipped)
    )
    return hashes


def anchored_runs(
    values: np.ndarray, offsets: np.ndarray, window: int, anchor: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Deal all windows into runs of neighbours with one anchor: (starts, lengths, anchor hashes).

    A window's anchor is its stretch of `anchor` values with the least hash, also known as its
    minimizer. It depends on nothing outside the window, so equal windows have equal anchors. No
    window crosses one of the `offsets`, and no run has more than `window - anchor + 1` windows.
    """
    choices = window - anchor + 1
    least = np.empty(len(values), np.uint64)
    for start in range(0, len(values), HASH_CHUNK_SIZE):
        hashes = window_hashes(values[start : start + HASH_CHUNK_SIZE + window], anchor)
        reach = 1
        while reach < choices:
            step = min(reach, choices - reach)
            hashes[:-step] = np.minimum(hashes[:-step], hashes[step:])
            reach += step
        least[start : start + HASH_CHUNK_SIZE] = hashes[:HASH_CHUNK_SIZE]

    fits = valid_window_mask(offsets, window)
    starts, lengths = find_runs(changes(least) | changes(fits))
    parts = np.where(fits[starts], -(-lengths // choices), 0)
    skipped = choices * expand_ranges(0, parts)
    starts = np.repeat(starts, parts) + skipped
    return (
        starts,
        np.minimum(np.repeat(lengths, parts) - skipped, choices),
        mix(least[starts]),
    )
