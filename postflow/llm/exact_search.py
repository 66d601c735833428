"""Exact top-k search that prunes candidates using per-segment means and standard deviations.

Split two vectors into the same segments. Their squared distance is at least the sum, over the
segments, of ``length * ((mean - mean')**2 + (std - std')**2)``, and finer segments give a tighter
bound (Hwang, Han and Ahn, "A Fast Nearest Neighbor Search Algorithm by Nonlinear Embedding", 2012).
The statistics preserve a vector's norm, so this lower bound on the distance is equivalent to an
upper bound on the inner product: the inner product of the statistics.
"""

import math
from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import explode, lit, pmod, sequence, xxhash64

from postflow.llm.vectors import (
    MAX_PAIRS_PER_BATCH,
    TopKTile,
    Vectors,
    paired_products,
    search_shards,
)

# Each level splits every segment of the previous level into this many segments.
REFINEMENT_FACTOR = 4
# A dense matrix product scores about this many pairs in the time it takes to score one by index.
_DENSE_SPEEDUP = 32


def exact_top_k(
    queries: Vectors, items: Vectors, k: int, skip_own_id: bool = True
) -> DataFrame:
    """Find each query's top ``k`` items by inner product, or all items if there are fewer.

    Returns ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score``. Ties are broken by the
    smaller ``vec_id``. With ``skip_own_id``, the item with the query's id is excluded. The result
    is empty if either input is empty; see :meth:`Vectors.of` for how invalid rows are handled.

    Integer vectors get exact integer scores, which saturate at the limits of the 64-bit range.

    Items are hash-partitioned into shards by id, so duplicate vectors do not cause skew.
    """
    n_shards = max(1, math.ceil(items.count / items.rows_per_shard()))
    return search_shards(
        queries.rows.withColumn("shard", explode(sequence(lit(0), lit(n_shards - 1)))),
        items.rows.withColumn(
            "shard", pmod(xxhash64("vec_id"), lit(n_shards)).cast("int")
        ),
        search_coarse_to_fine,
        queries_per_shard=queries.count,
        dimension=items.dimension,
        k=k,
        skip_own_id=skip_own_id,
    )


def segment_lengths(dimension: int) -> list[int]:
    """Return the segment length of each level, from the whole vector down to single components."""
    lengths = [1]
    while lengths[-1] < dimension:
        lengths.append(lengths[-1] * REFINEMENT_FACTOR)
    return lengths[::-1]


def segment_statistics(vectors: np.ndarray, length: int) -> np.ndarray:
    """Compute each segment's mean and standard deviation, both scaled by sqrt(segment length)."""
    if length == 1:
        return vectors
    starts = np.arange(0, vectors.shape[1], length)
    sizes = np.diff(starts, append=vectors.shape[1])
    means = np.add.reduceat(vectors, starts, axis=1) / sizes
    sum_squares = np.add.reduceat(
        (vectors - np.repeat(means, sizes, axis=1)) ** 2, starts, axis=1
    )
    return np.hstack([means * np.sqrt(sizes), np.sqrt(sum_squares)])


def search_coarse_to_fine(tile: TopKTile) -> None:
    """Submit to the tile each pair whose upper bound meets the query's threshold at every level."""
    levels = [
        (
            segment_statistics(tile.queries, length),
            segment_statistics(tile.items, length),
        )
        for length in segment_lengths(tile.items.shape[1])
    ]
    for chunk in _doubling_chunks(
        len(tile.items), MAX_PAIRS_PER_BATCH // len(tile.queries)
    ):
        chunk_levels = (
            (query_stats, item_stats[chunk]) for query_stats, item_stats in levels
        )
        query_idx, item_idx = _prune_candidates(chunk_levels, tile.floor())
        tile.offer(query_idx, chunk.start + item_idx)


def _prune_candidates(
    levels: Iterator[tuple[np.ndarray, np.ndarray]], thresholds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the query and item indices of the pairs that pass the bound check at every level.

    Uses a dense mask while many candidates remain, then switches to index arrays.
    """
    mask = True
    for query_stats, item_stats in levels:
        mask = mask & (query_stats @ item_stats.T >= thresholds[:, None])
        if np.count_nonzero(mask) * _DENSE_SPEEDUP < mask.size:
            break
    query_idx, item_idx = np.nonzero(mask)
    for query_stats, item_stats in levels:
        mask = (
            paired_products(query_stats, item_stats, query_idx, item_idx)
            >= thresholds[query_idx]
        )
        query_idx = query_idx[mask]
        item_idx = item_idx[mask]
    return query_idx, item_idx


def _doubling_chunks(n_items: int, max_size: int) -> Iterator[slice]:
    """Yield slices that double in size, so the first few items set a threshold for the rest."""
    start = 0
    while start < n_items:
        stop = start + max(1, min(start + 8, max_size))
        yield slice(start, stop)
        start = stop
