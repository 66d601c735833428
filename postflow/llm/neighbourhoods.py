"""Hash keys for matching lines within a small word-level edit distance.

A line is represented as an array of word hashes and hashed with a polynomial rolling hash, so the
hashes of all its variants can be derived from one prefix sum.
"""

from collections.abc import Iterator

import numpy as np

from postflow.llm.arrays import GOLDEN_RATIO_64, mix64

_GAP = np.uint64(0x5555555555555555)
_GOLDEN_RATIO_INVERSE = np.uint64(pow(int(GOLDEN_RATIO_64), -1, 1 << 64))


def variant_keys(
    words: np.ndarray, max_edits: int, start: int = 0
) -> Iterator[np.ndarray]:
    """Yield the hash keys of a line's deletion neighbourhood in chunks.

    Each variant has ``max_edits`` gap markers, each replacing a word or inserted between words. Two
    lines share a variant if and only if they are within ``max_edits`` insertions, deletions and
    substitutions, since they can differ only at the gaps. A line of ``n`` words has about
    ``(2 * n) ** max_edits / max_edits!`` variants.
    """
    if max_edits > 1:
        for position in range(start, len(words) + 1):
            for n_deleted in range(1 + (position < len(words))):
                variant = np.concatenate(
                    [words[:position], [_GAP], words[position + n_deleted :]]
                )
                yield from variant_keys(variant, max_edits - 1, position + 1)
        return
    powers = _powers(GOLDEN_RATIO_64, len(words) + 1)
    prefix_hashes = _prefix_sums(words * powers[:-1])
    prefix_with_gap = (prefix_hashes + _GAP * powers)[start:]
    suffix_hashes = prefix_hashes[-1] - prefix_hashes[start:]
    yield np.concatenate(
        [
            prefix_with_gap[:-1] + suffix_hashes[1:],
            prefix_with_gap + suffix_hashes * GOLDEN_RATIO_64,
        ]
    )


def segment_keys(
    words: np.ndarray, starts: np.ndarray, ends: np.ndarray, max_edits: int
) -> np.ndarray:
    """Return a row of blocking keys for each line ``words[start:end]``.

    Near-duplicate lines share at least one key: of ``max_edits + 1`` disjoint segments of the
    shorter line, at least one is unedited. An intact first or last segment is a prefix or suffix of
    the other line, and any other is shifted by at most ``max_edits`` words. Segment lengths are
    rounded so that most lines need keys for only one length.
    """
    prefix_hashes = _prefix_sums(words * _powers(GOLDEN_RATIO_64, len(words)))
    inverse_powers = _powers(_GOLDEN_RATIO_INVERSE, len(words) + 1)
    keys = []
    for length_diff in range(max_edits + 1):
        length = _round_down_lengths(
            np.maximum(ends - starts - length_diff, 0) // (max_edits + 1)
        )
        segment_offsets = [(0, starts), (max_edits, ends - length)] + [
            (segment, np.clip(starts + segment * length + shift, starts, ends - length))
            for segment in range(1, max_edits)
            for shift in range(-max_edits, max_edits + 1)
        ]
        for segment, offset in segment_offsets:
            keys.append(
                mix64(
                    (prefix_hashes[offset + length] - prefix_hashes[offset])
                    * inverse_powers[offset]
                    + segment
                )
            )
    return np.stack(keys, axis=1)


def within_edit_distance(first: list, second: list, max_edits: int) -> bool:
    """Return whether the Levenshtein distance between the lists is at most ``max_edits``."""
    if abs(len(first) - len(second)) > max_edits:
        return False
    mismatches = (
        position for position, (a, b) in enumerate(zip(first, second)) if a != b
    )
    if (position := next(mismatches, None)) is None:
        return True
    return max_edits > 0 and any(
        within_edit_distance(
            first[position + a :], second[position + b :], max_edits - 1
        )
        for a, b in ((1, 1), (1, 0), (0, 1))
    )


def _round_down_lengths(lengths: np.ndarray) -> np.ndarray:
    """Round each length down to three significant bits."""
    dropped_bits = np.maximum(np.frexp(lengths)[1] - 3, 0)
    return lengths >> dropped_bits << dropped_bits


def _powers(base: np.uint64, n: int) -> np.ndarray:
    factors = np.full(n, base)
    factors[:1] = 1
    return np.cumprod(factors)


def _prefix_sums(values: np.ndarray) -> np.ndarray:
    return np.cumulative_sum(values, include_initial=True)
