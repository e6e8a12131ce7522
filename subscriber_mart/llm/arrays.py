"""NumPy helpers for processing a batch of rows within a task."""

import numpy as np

# An odd number near 2**64 divided by the golden ratio, and the SplitMix64 multipliers.
GOLDEN_RATIO_64 = 0x9E3779B97F4A7C15
SPLITMIX_MULTIPLIERS = (0xBF58476D1CE4E5B9, 0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Return a well-distributed 64-bit hash of each uint64 value (the SplitMix64 finalizer)."""
    values = (values ^ (values >> 30)) * np.uint64(SPLITMIX_MULTIPLIERS[0])
    values = (values ^ (values >> 27)) * np.uint64(SPLITMIX_MULTIPLIERS[1])
    return values ^ (values >> 31)


def combine_hashes(salt: int, *parts: np.ndarray) -> np.ndarray:
    """Combine hash arrays element-wise. Different salts give unrelated hashes."""
    combined = np.uint64((salt + 1) * GOLDEN_RATIO_64 % 2**64)
    for part in parts:
        combined = mix64(combined + part.astype(np.uint64, copy=False))
    return combined


def expand_ranges(
    starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Expand the ranges ``[start, end)`` into integers, returning ``(range indices, values)``."""
    lengths = np.maximum(ends - starts, 0)
    range_idx = np.repeat(np.arange(len(starts)), lengths)
    return (
        range_idx,
        np.arange(len(range_idx))
        + (starts - (np.cumsum(lengths) - lengths))[range_idx],
    )


def merge_ranges(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent ranges ``[start, end)`` into sorted, disjoint ranges."""
    if not len(starts):
        return starts, ends
    order = np.argsort(starts)
    starts = starts[order]
    ends = np.maximum.accumulate(ends[order])
    has_gap = starts[1:] > ends[:-1]
    return starts[np.append(True, has_gap)], ends[np.append(has_gap, True)]


class RollingHash:
    """Polynomial rolling hash that uses prefix sums to hash any range in constant time."""

    def __init__(self, values: np.ndarray):
        self._powers = np.full(len(values) + 1, GOLDEN_RATIO_64, np.uint64).cumprod()
        self._sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(values * self._powers[:-1], out=self._sums[1:])
        self._unscale = np.uint64(pow(GOLDEN_RATIO_64, -len(values), 2**64))

    def of(self, starts: np.ndarray | slice, ends: np.ndarray | slice) -> np.ndarray:
        shifted = (self._sums[ends] - self._sums[starts]) * self._powers[::-1][starts]
        return mix64(shifted * self._unscale)

    def runs(self, window_size: int) -> np.ndarray:
        """Return the hash of every sliding window of ``window_size`` values."""
        return self.of(slice(None, -window_size), slice(window_size, None))


class KeyIndex:
    """Lookup index over fixed 64-bit ``keys``. A bitmap prefilter skips binary search for most misses."""

    def __init__(self, keys: np.ndarray):
        self._rows = np.argsort(keys, kind="stable")
        self._keys = keys[self._rows]
        prefix_bits = min(max(len(keys).bit_length() + 5, 16), 24)
        self._shift = 64 - prefix_bits
        self._seen = np.zeros(2**prefix_bits, bool)
        self._seen[keys >> self._shift] = True

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return ``(hash indices, key indices)`` for every match between ``hashes`` and the keys."""
        candidates = np.flatnonzero(self._seen[(hashes >> self._shift).view(np.int64)])
        starts = np.searchsorted(self._keys, hashes[candidates], "left")
        candidate_idx, key_idx = expand_ranges(
            starts, np.searchsorted(self._keys, hashes[candidates], "right")
        )
        return candidates[candidate_idx], self._rows[key_idx]


class UnionFind:
    """Union-find over the rows of one tile, so that each tile emits at most one edge per row."""

    def __init__(self, size: int):
        self.roots = np.arange(size)

    def join(self, left: np.ndarray, right: np.ndarray) -> None:
        while (roots_differ := self.roots[left] != self.roots[right]).any():
            left = self.roots[left[roots_differ]]
            right = self.roots[right[roots_differ]]
            np.minimum.at(self.roots, np.maximum(left, right), np.minimum(left, right))
            while ((grandparents := self.roots[self.roots]) != self.roots).any():
                self.roots = grandparents
