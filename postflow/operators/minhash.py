"""MinHash signatures and locality-sensitive hashing (LSH) for Jaccard similarity."""

import math
import random
from bisect import bisect_left
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import explode, expr

from postflow.functions.literals import typed_literal

N_HASHES = 128
MAX_BANDS = 1500
# Target LSH recall for pairs exactly at the threshold. Recall is higher for more similar pairs.
RECALL = 0.99
# Prune a pair if its sketch mismatch count is this many standard deviations above the expected
# count. This drops about 0.3% of the pairs exactly at the threshold.
SKETCH_MARGIN = 2.75
SKETCH_BITS = 4

_WORD_BITS = 64


def minhash_signature(item_hash: str, in_bands: str) -> Column:
    """Aggregate a set's items into the minimum hash for each of ``N_HASHES`` hash functions.

    The lowest bit of each hash stores the item's ``in_bands`` flag, for :meth:`Banding.buckets`.
    """
    min_hashes = (
        f"min(hash({item_hash} ^ {n}) & -2 | int({in_bands}))" for n in range(N_HASHES)
    )
    return expr(f"array({', '.join(min_hashes)})")


def b_bit_sketch(signature_col: str) -> Column:
    """Pack ``SKETCH_BITS`` bits of each hash into 64 bytes (Li and König, "b-Bit Minwise Hashing").

    For each block of 64 hashes, one word holds their first bits, the next their second, and so on.
    """
    return expr(f"""
        flatten(transform(sequence(1, {N_HASHES}, {_WORD_BITS}), start ->
            transform(sequence(1, {SKETCH_BITS}), bit -> aggregate(
                slice({signature_col}, start, {_WORD_BITS}),
                0L,
                (word, value) -> shiftleft(word, 1) | getbit(value, bit)
            ))
        ))""")


def may_be_similar(left_sketch: str, right_sketch: str, threshold: float) -> Column:
    """Return whether two sketches are close enough to warrant an exact comparison of their sets."""
    n_words = N_HASHES // _WORD_BITS * SKETCH_BITS
    xor_exprs = [f"({left_sketch}[{n}] ^ {right_sketch}[{n}])" for n in range(n_words)]
    blocks = (
        xor_exprs[start : start + SKETCH_BITS]
        for start in range(0, n_words, SKETCH_BITS)
    )
    n_mismatches = expr(
        " + ".join(f"bit_count({' | '.join(block)})" for block in blocks)
    )
    # Correct for different hashes that collide when truncated to SKETCH_BITS bits.
    p_mismatch = (1 - threshold) * (1 - 2**-SKETCH_BITS)
    stddev = math.sqrt(N_HASHES * p_mismatch * (1 - p_mismatch))
    return n_mismatches <= N_HASHES * p_mismatch + SKETCH_MARGIN * stddev


@dataclass(frozen=True)
class Banding:
    """LSH banding: two sets collide if all ``width`` hashes match in any of ``n_bands`` bands.

    All bands sample their hashes from the same signature, so extra bands need no extra hashing.
    """

    width: int
    n_bands: int

    @classmethod
    def choose(cls, n_sets: int, threshold: float) -> "Banding":
        """Choose bands that reach ``RECALL``, widening with ``n_sets`` to limit false positives."""
        for width in range(max(3, int(math.log10(max(n_sets, 1)))), 0, -1):
            options = [cls(width, n_bands) for n_bands in range(1, MAX_BANDS + 1)]
            index = bisect_left(
                options, RECALL, key=lambda option: option.recall(threshold)
            )
            if index < len(options):
                return options[index]
        raise ValueError(
            f"{N_HASHES} hashes are too few for a threshold of {threshold}"
        )

    def recall(self, similarity: float) -> float:
        """Return the probability that two sets of this similarity collide in at least one band."""
        p_miss = 0.0
        for n_equal in range(N_HASHES + 1):
            n_combinations = math.comb(N_HASHES, n_equal)
            pmf = (
                n_combinations
                * similarity**n_equal
                * (1 - similarity) ** (N_HASHES - n_equal)
            )
            p_band_match = math.comb(n_equal, self.width) / math.comb(
                N_HASHES, self.width
            )
            p_miss += pmf * (1 - p_band_match) ** self.n_bands
        return 1 - p_miss

    def buckets(self, sets: DataFrame, *columns: str) -> DataFrame:
        """Explode each ``signature`` into one row per band, with ``columns`` and its ``bucket``.

        A band is dropped unless all of its items were flagged ``in_bands``.
        """
        rng = random.Random(0)
        bands = [rng.sample(range(N_HASHES), self.width) for _ in range(self.n_bands)]
        hashes = [f"signature[band[{n}]]" for n in range(self.width)]
        return (
            sets.withColumn("band", explode(typed_literal(bands, "array<array<int>>")))
            .where(f"({' & '.join(hashes)} & 1) = 1")
            .selectExpr(*columns, f"xxhash64({', '.join(hashes)}) AS bucket")
        )
