"""NumPy helpers for runs, ranges and 64-bit hashes."""

from functools import partial, reduce

import numpy as np

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_FIRST_MULTIPLIER = np.uint64(0xBF58476D1CE4E5B9)
_SECOND_MULTIPLIER = np.uint64(0x94D049BB133111EB)
_VALUES_IN_CACHE = 1 << 13
# Each round reduces the error to about its square root, leaving a few positions among millions.
_INTERPOLATION_ROUNDS = 3
_BINARY_SEARCH_STEPS = (8, 4, 2, 1)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a uint64 bijection where each bit depends on all input bits."""
    mixed = values >> 30
    mixed ^= values
    mixed *= _FIRST_MULTIPLIER
    mixed ^= mixed >> 27
    mixed *= _SECOND_MULTIPLIER
    mixed ^= mixed >> 31
    return mixed


def chain(hashes: np.ndarray, following: np.ndarray) -> np.ndarray:
    """Update each sequence's hash with its next value from ``following``."""
    return mix64(hashes * GOLDEN_RATIO_64 + following)


def lengths_to_offsets(lengths) -> np.ndarray:
    """Convert contiguous segment lengths to start offsets, followed by the final end offset."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, dtype=np.int64, out=offsets[1:])
    return offsets


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the first element of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_run_start[1:])
    return is_run_start


def run_offsets(values: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal values, followed by the final end offset."""
    return np.append(np.flatnonzero(run_start_mask(values)), len(values))


def sorted_distinct(values: np.ndarray) -> np.ndarray:
    """Return the sorted distinct values, several times faster than ``np.unique`` for hashes."""
    sorted_values = np.sort(values)
    return sorted_values[run_start_mask(sorted_values)]


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each segment independently of its neighbours. Empty segments sum to 0."""
    is_nonempty = offsets[1:] > offsets[:-1]
    sums = np.zeros(len(is_nonempty), values.dtype)
    sums[is_nonempty] = np.add.reduceat(values, offsets[:-1][is_nonempty])
    return sums


def hash_columns(matrix: np.ndarray) -> np.ndarray:
    """Hash each column of a uint64 matrix."""
    hashes = np.ones(matrix.shape[1], np.uint64)
    for start in range(0, len(hashes), _VALUES_IN_CACHE):
        chunk = slice(start, start + _VALUES_IN_CACHE)
        hashes[chunk] = reduce(chain, matrix[:, chunk], hashes[chunk])
    return hashes


def sort_hashes(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return uint64 hashes in ascending order, along with their original indices.

    ``sort`` is several times faster than ``argsort``, so the indices are packed into the low bits
    of the sort keys. A second pass reorders the few hashes that differ only in those bits.
    """
    index_mask = np.uint64((1 << len(hashes).bit_length()) - 1)
    keys = hashes & ~index_mask
    keys |= np.arange(len(hashes), dtype=np.uint64)
    keys.sort()
    keys &= index_mask
    order = keys.view(np.int64)
    sorted_hashes = hashes.take(order)
    if (sorted_hashes[1:] < sorted_hashes[:-1]).any():
        correction = np.argsort(sorted_hashes, kind="stable")
        return sorted_hashes.take(correction), order.take(correction)
    return sorted_hashes, order


def search_hashes(sorted_hashes: np.ndarray, queries: np.ndarray) -> np.ndarray:
    """Compute ``sorted_hashes.searchsorted(queries)`` with far fewer memory reads.

    ``sorted_hashes`` must not be empty. Hashes are uniformly distributed, so interpolation search
    estimates each position. The few queries far from their estimate fall back to binary search.
    """
    value_at = partial(sorted_hashes.take, mode="clip")
    density = len(sorted_hashes) / 2**64
    lower = (queries * density).astype(np.intp)
    for _ in range(_INTERPOLATION_ROUNDS):
        lower += ((queries - value_at(lower)).view(np.int64) * density).astype(np.intp)
    lower -= _BINARY_SEARCH_STEPS[0]
    for step in _BINARY_SEARCH_STEPS:
        lower += step * (value_at(lower + step) < queries)
    indices = lower + 1
    misses = np.flatnonzero(
        (value_at(lower) >= queries) | (value_at(indices) < queries)
    )
    indices[misses] = sorted_hashes.searchsorted(queries[misses])
    return indices


def factorize_hashes(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct hashes and the index of each input hash among them."""
    sorted_hashes, order = sort_hashes(hashes)
    is_run_start = run_start_mask(sorted_hashes)
    codes = np.empty(len(hashes), np.intp)
    codes[order] = np.cumsum(is_run_start) - 1
    return sorted_hashes.compress(is_run_start), codes
