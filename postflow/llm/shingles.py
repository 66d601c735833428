"""Word shingling and candidate filters derived from a Jaccard similarity threshold."""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import floor, log

from postflow.llm.arrays import chain, hash_columns, sorted_distinct
from postflow.llm.words import split_words


@dataclass(frozen=True)
class SetPartitioning:
    """A hash-partitioned set. Any matching set differs in at most ``slack`` partitions."""

    signatures: np.ndarray
    is_filled: np.ndarray
    slack: int


@dataclass(frozen=True)
class Similarity:
    """Texts match if their ``n_words``-word shingle sets reach ``percent`` Jaccard similarity.

    ASCII letters are lowercased. A text with fewer than ``n_words`` words forms a single shingle.
    A text with no words has no shingles and never matches. Shingles are compared by 64-bit hash.
    """

    n_words: int = 5
    percent: int = 80

    def __post_init__(self):
        if self.n_words < 1 or not 0 < self.percent <= 100:
            raise ValueError("n_words must be positive, and percent between 1 and 100")

    def sets_of(self, texts: Sequence[bytes]) -> Iterator[np.ndarray]:
        """Yield each text's distinct shingle hashes in ascending order."""
        words = split_words(texts, fold_case=True)
        shingles = words.hashes
        for offset in range(1, self.n_words):
            shingles = chain(shingles[:-1], words.hashes[offset:])
        for start, end in pairwise(words.offsets.tolist()):
            if 0 < end - start < self.n_words:
                yield hash_columns(words.hashes[start:end, None])
            else:
                yield sorted_distinct(
                    shingles[start : max(start, end - self.n_words + 1)]
                )

    def is_reached(self, overlap_size, total_size):
        """Check whether an overlap meets the threshold, in exact integer math. Accepts arrays."""
        return 100 * overlap_size >= self.percent * (total_size - overlap_size)

    def slack(self, size: int) -> int:
        """Return the maximum symmetric difference between a set of this size and a matching set."""
        return size * (100 - self.percent) // self.percent

    def band(self, size: Column) -> Column:
        """Return the size bucket. Matching sets fall in the same or adjacent buckets."""
        return floor(log(size) / math.log(100.1 / self.percent))

    def divisions(self, shingles: np.ndarray) -> Iterator[SetPartitioning]:
        """Yield one partitioning for each partition count an equal or smaller match could use.

        Partition counts are powers of two and exceed the number of shingles that may differ, so
        matching sets have at least one identical partition.
        """
        size = len(shingles)
        if not size:
            return
        prefix_sums = np.cumulative_sum(shingles, include_initial=True)
        min_match_size = -(-size * self.percent // 100)
        for bits in range(self._part_bits(min_match_size), self._part_bits(size) + 1):
            partition_ids = np.arange(1 << bits, dtype=np.uint64)
            offsets = np.append(shingles.searchsorted(partition_ids << 64 - bits), size)
            signatures = chain(
                partition_ids + (1 << bits),
                prefix_sums[offsets[1:]] - prefix_sums[offsets[:-1]],
            )
            max_mismatches = min(self.slack(size), (2 << bits) // 3 - 1)
            yield SetPartitioning(
                signatures, offsets[1:] > offsets[:-1], max_mismatches
            )

    def _part_bits(self, size: int) -> int:
        """Return log2 of the partition count for a set of this size.

        Uses at least 1.5x the required partitions so the most frequent signatures can be skipped.
        """
        return (math.ceil(1.5 * (self.slack(size) + 1)) - 1).bit_length()


def find_similar_pairs_in_tile(
    sets: Sequence[np.ndarray],
    n_left: int,
    similarity: Similarity,
    skip_connected: bool,
) -> Iterator[tuple[int, int, int]]:
    """Yield each matching pair in a tile as two indices into ``sets`` and their overlap size.

    The first ``n_left`` sets are compared with the rest, or self-joined if there are no others.
    Each bit that differs between two bitmaps implies a shingle found in only one of the sets, so
    the popcount gives an upper bound on their overlap (Sandes et al., "Bitmap Filter", 2017). Only
    candidates that pass this filter are intersected. With ``skip_connected``, pairs already in the
    same connected component are also skipped.
    """
    sizes = np.array([len(shingles) for shingles in sets])
    components = np.arange(len(sets))
    bitmaps = parity_bitmaps(
        sets, max(64, 8 << similarity.slack(int(sizes.max())).bit_length())
    )
    for left in range(n_left):
        candidates = np.arange(n_left if n_left < len(sets) else left + 1, len(sets))
        candidates = candidates[components[candidates] != components[left]]
        total_sizes = sizes[left] + sizes[candidates]
        hamming_distances = np.bitwise_count(bitmaps[candidates] ^ bitmaps[left]).sum(
            axis=1, dtype=np.int64
        )
        size_diffs = abs(sizes[left] - sizes[candidates])
        max_overlaps = (total_sizes - np.maximum(hamming_distances, size_diffs)) // 2
        for right in candidates[
            similarity.is_reached(max_overlaps, total_sizes)
        ].tolist():
            if components[right] == components[left]:
                continue
            overlap_size = overlap(sets[left], sets[right])
            if similarity.is_reached(overlap_size, sizes[left] + sizes[right]):
                yield left, right, overlap_size
                if skip_connected:
                    components[components == components[right]] = components[left]


def parity_bitmaps(sets: Sequence[np.ndarray], n_bits: int) -> np.ndarray:
    """Build one bitmap per set, as a row of 64-bit words, by toggling one bit per shingle."""
    bit_indices = ((shingles % n_bits).view(np.int64) for shingles in sets)
    return np.stack(
        [np.packbits(np.bincount(indices, None, n_bits) & 1) for indices in bit_indices]
    ).view("u8")


def overlap(first: np.ndarray, second: np.ndarray) -> int:
    """Return the intersection size of two arrays sorted in ascending order."""
    return np.count_nonzero(
        second.take(second.searchsorted(first), mode="clip") == first
    )
