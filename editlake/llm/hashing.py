"""Vectorized hashing and indexing for NumPy arrays. All hashes are unsigned 64-bit and stable across machines."""

import numpy as np

# The golden-ratio increment and the two multipliers of the SplitMix64 generator.
_BASE = 0x9E3779B97F4A7C15
_FIRST_MULTIPLIER = 0xBF58476D1CE4E5B9
_SECOND_MULTIPLIER = 0x94D049BB133111EB
_INVERSE_BASE = pow(_BASE, -1, 2**64)
_LOW_32_BITS_MASK = np.uint64(2**32 - 1)


def mix_bits(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection in which every input bit affects every output bit."""
    values = (values ^ (values >> 30)) * _FIRST_MULTIPLIER
    values ^= values >> 27
    values *= _SECOND_MULTIPLIER
    return values ^ (values >> 31)


class RollingHash:
    """Karp-Rabin rolling hash that uses prefix sums to hash any range of a sequence in constant time."""

    def __init__(self, symbols: np.ndarray):
        self._sums = np.zeros(len(symbols) + 1, np.uint64)
        np.cumsum(symbols * _powers(_INVERSE_BASE, len(symbols)), out=self._sums[1:])
        self._shifts = _powers(_BASE, len(symbols) + 1)

    def between(
        self, starts: np.ndarray | slice, ends: np.ndarray | slice
    ) -> np.ndarray:
        """Return the hash of each range ``[start, end)``."""
        return mix_bits((self._sums[ends] - self._sums[starts]) * self._shifts[ends])

    def grams(self, length: int) -> np.ndarray:
        """Return the hash of every n-gram of ``length`` symbols, indexed by start position."""
        return self.between(slice(None, -length), slice(length, None))


def sliding_window_argmin(hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Return the index of each sliding window's minimum hash, comparing the upper 32 bits. Ties go to the rightmost."""
    sort_keys = (hashes | _LOW_32_BITS_MASK) - np.arange(len(hashes), dtype=np.uint64)
    current_size = 1
    while current_size < window_size:
        step = min(current_size, window_size - current_size)
        sort_keys = np.minimum(sort_keys[:-step], sort_keys[step:])
        current_size += step
    return (~sort_keys & _LOW_32_BITS_MASK).view(np.int64)


class HashIndex:
    """Maps distinct hashes to IDs in sorted order. A low-bits prefilter skips the binary search for most non-members."""

    def __init__(self, hashes: np.ndarray):
        self.hashes = np.unique(hashes.astype(np.uint64))
        self._occupied = np.zeros(16 << len(self.hashes).bit_length(), bool)
        self._occupied[self._slots(self.hashes)] = True

    def __len__(self) -> int:
        return len(self.hashes)

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Look up ``hashes`` and return the input positions and IDs of those present in the index."""
        positions = np.flatnonzero(self._occupied[self._slots(hashes)])
        ids = np.searchsorted(self.hashes[:-1], hashes[positions])
        is_match = self.hashes[ids] == hashes[positions]
        return positions[is_match], ids[is_match]

    def _slots(self, hashes: np.ndarray) -> np.ndarray:
        return hashes.view(np.int64) & (len(self._occupied) - 1)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + length)`` into one array."""
    return np.repeat(starts - (np.cumsum(lengths) - lengths), lengths) + np.arange(
        lengths.sum()
    )


def run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the start index of each run of consecutive rows that are equal in all ``columns``."""
    changed = np.ones(len(columns[0]), bool)
    changed[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return np.flatnonzero(changed)


def merge_ranges(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sort ``[start, end)`` ranges and merge those that overlap. Adjacent ranges are not merged."""
    starts, ends = np.sort(starts), np.sort(ends)
    is_boundary = np.ones(len(starts) + 1, bool)
    is_boundary[1:-1] = starts[1:] >= ends[:-1]
    return starts[is_boundary[:-1]], ends[is_boundary[1:]]


def distinct_pairs(
    group_ids: np.ndarray, values: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct ``(group_id, value)`` pairs in ascending order. Values must be below ``2**32``."""
    packed = np.sort((group_ids.astype(np.int64) << 32) | values.astype(np.int64))
    packed = packed[run_starts(packed)]
    return packed >> 32, packed & (2**32 - 1)


def sum_by_group(
    values: np.ndarray, group_ids: np.ndarray, n_groups: int
) -> np.ndarray:
    """Sum the rows of ``values`` for each of ``n_groups`` groups. ``group_ids`` must be sorted in ascending order."""
    totals = np.zeros((n_groups, *values.shape[1:]), values.dtype)
    starts = run_starts(group_ids)
    totals[group_ids[starts]] = np.add.reduceat(values, starts, axis=0)
    return totals


def _powers(base: int, count: int) -> np.ndarray:
    return np.cumprod(np.full(count, base, np.uint64))
