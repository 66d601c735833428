"""Approximate maximum inner product search with an inverted multi-index.

The two halves of a vector are quantised separately, so two codebooks of ``n`` centroids divide the
space into ``n * n`` cells (Babenko and Lempitsky, "The Inverted Multi-Index", 2012). The distance
from a query half to a centroid is their negative inner product, which is additive across halves.
"""

import heapq
import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, floor, get, pmod, xxhash64

from postflow.functions.literals import typed_literal
from postflow.llm.arrays import lengths_to_offsets, concat_ranges, run_offsets
from postflow.llm.exact_search import exact_top_k
from postflow.llm.storage import repeatable_sample, store
from postflow.llm.tasks import Batches, map_batches
from postflow.llm.vectors import (
    MAX_PAIRS_PER_BATCH,
    TopKTile,
    Vectors,
    to_matrix,
    search_shards,
    iter_slices,
)

# Caps the cell size table, which is collected and sent to tasks, at about a million entries.
MAX_CENTROIDS = 1024
ENTRIES_PER_CELL = 16
# Sample size limits for fitting the codebooks and for measuring recall.
TRAINING_VECTORS = 32_768
CALIBRATION_QUERIES = 256

_QUERY_BATCH_SIZE = 256


@dataclass(frozen=True)
class Codebooks:
    """Centroids for each vector half. Cell ``i * len(second) + j`` pairs ``i`` with ``j``."""

    first: np.ndarray
    second: np.ndarray

    @classmethod
    def fit(cls, vectors: np.ndarray, n_centroids: int) -> "Codebooks":
        """Run k-means on each half of the vectors."""
        return cls(*(_k_means(half, n_centroids) for half in _split_in_half(vectors)))

    def cells_of(self, vectors: np.ndarray) -> np.ndarray:
        """Assign each vector to a cell using the nearest centroid for each half."""
        first, second = _split_in_half(vectors)
        return _nearest_centroids(first, self.first) * len(
            self.second
        ) + _nearest_centroids(second, self.second)

    def distances(self, query: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the distances from each query half to the centroids in its codebook."""
        first, second = _split_in_half(query)
        return -(self.first @ first), -(self.second @ second)

    def nearest_cells(self, query: np.ndarray) -> Iterator[int]:
        """Yield all cells by ascending total distance. The heap holds one cell per active row."""
        distances = self.distances(query)
        rows, columns = (np.argsort(half, kind="stable").tolist() for half in distances)
        row_distances, column_distances = (np.sort(half).tolist() for half in distances)
        heap = [(row_distances[0] + column_distances[0], 0, 0)]
        while heap:
            _, row, column = heapq.heappop(heap)
            yield rows[row] * len(columns) + columns[column]
            if column + 1 < len(columns):
                heapq.heappush(
                    heap,
                    (
                        row_distances[row] + column_distances[column + 1],
                        row,
                        column + 1,
                    ),
                )
            if column == 0 and row + 1 < len(rows):
                heapq.heappush(
                    heap, (row_distances[row + 1] + column_distances[0], row + 1, 0)
                )


@dataclass(frozen=True)
class MultiIndex:
    """An inverted multi-index that stores each item with its ``cell``.

    Cells are concatenated in order and split into equal-sized shards. A heavily skewed cell
    therefore spans many shards, and a query is routed only to the shards of the cells it probes.
    """

    codebooks: Codebooks
    entries: Vectors
    cell_sizes: np.ndarray

    @classmethod
    def build(
        cls,
        items: Vectors,
        n_centroids: int | None = None,
        training_vectors: int = TRAINING_VECTORS,
    ) -> "MultiIndex":
        """Fit the codebooks on at most ``training_vectors`` items, and index all items.

        By default, ``n_centroids`` is chosen to give about ``ENTRIES_PER_CELL`` entries per cell.
        """
        if n_centroids is None:
            n_centroids = min(
                MAX_CENTROIDS, math.isqrt(items.count // ENTRIES_PER_CELL) + 1
            )
        if not 1 <= n_centroids <= MAX_CENTROIDS:
            raise ValueError(f"n_centroids must be between 1 and {MAX_CENTROIDS}")
        dimension = items.dimension
        sample = repeatable_sample(
            items.rows, "vec_id", items.count, training_vectors
        ).toArrow()
        codebooks = Codebooks.fit(
            to_matrix(sample["embedding"], dimension), n_centroids
        )

        def assign_cells(batches: Batches) -> Batches:
            for batch in batches:
                cells = codebooks.cells_of(to_matrix(batch["embedding"], dimension))
                yield batch.append_column("cell", pa.array(cells, pa.int32()))

        schema = "vec_id bigint, embedding array<double>, cell int"
        entries = store(
            map_batches(_cast_to_doubles(items), assign_cells, schema), "multi-index"
        ).rows
        cell_counts = entries.groupBy("cell").count().toArrow()
        sizes = np.zeros(len(codebooks.first) * len(codebooks.second), np.int64)
        sizes[cell_counts["cell"].to_numpy()] = cell_counts["count"].to_numpy()
        return cls(codebooks, Vectors(entries, items.count, dimension), sizes)

    def depth_for_recall(
        self,
        queries: Vectors,
        k: int,
        recall: float = 0.96,
        skip_own_id: bool = True,
        calibration_queries: int = CALIBRATION_QUERIES,
    ) -> int:
        """Return the minimum ``depth`` that reaches the target recall@k on a sample of queries.

        Ground-truth neighbours for the sampled queries come from an exact search over all entries.
        """
        sample_df = repeatable_sample(
            queries.rows, "vec_id", queries.count, calibration_queries
        )
        sample = sample_df.select("vec_id", "embedding").toArrow()
        if not len(sample):
            return 0
        spark = queries.rows.sparkSession
        sample_queries = Vectors(
            spark.createDataFrame(sample), len(sample), queries.dimension
        )
        ground_truth = broadcast(
            exact_top_k(sample_queries, self.entries, k, skip_own_id)
        )
        neighbours = (
            self.entries.rows.join(ground_truth, "vec_id")
            .select("query_id", "cell")
            .toArrow()
        )
        query_ids = neighbours["query_id"].to_numpy()
        cells = neighbours["cell"].to_numpy()

        depths = []
        vectors = to_matrix(sample["embedding"], self.entries.dimension)
        for query_id, query in zip(sample["vec_id"].to_numpy(), vectors):
            order = np.argsort(
                np.add.outer(*self.codebooks.distances(query)), None, "stable"
            )
            entries_before = np.empty(len(order), np.int64)
            entries_before[order] = lengths_to_offsets(self.cell_sizes[order])[:-1]
            depths += (entries_before[cells[query_ids == query_id]] + 1).tolist()
        return int(np.quantile(depths, recall, method="higher")) if depths else 0

    def search(
        self, queries: Vectors, k: int, depth: int, skip_own_id: bool = True
    ) -> DataFrame:
        """Find each query's top ``k`` items in the nearest cells covering ``depth`` entries.

        Returns ``query_id``, ``rank`` (one-based), ``vec_id`` and the exact ``score``. Ties are
        broken by ascending ``vec_id``. Cells are scanned in full, and enough are probed to return
        ``k`` items if that many exist. ``skip_own_id`` excludes the item with the query's id. The
        result is empty if there are no queries or items. See :meth:`Vectors.of` for how invalid
        rows are handled.
        """
        shard_size = self.entries.rows_per_shard()
        probes = store(
            self._probes(queries, max(depth, k + 1), shard_size), "probes"
        ).rows
        (max_queries_per_shard,) = (
            probes.groupBy("shard").count().agg(F.max("count")).first()
        )

        cell_offsets = typed_literal(
            lengths_to_offsets(self.cell_sizes).tolist(), "array<bigint>"
        )
        start = get(cell_offsets, "cell")
        end = get(cell_offsets, col("cell") + 1)
        position = start + pmod(xxhash64("vec_id"), end - start)
        return search_shards(
            probes,
            self.entries.rows.withColumn("shard", floor(position / shard_size)),
            _rerank_cells,
            queries_per_shard=max_queries_per_shard or 0,
            dimension=self.entries.dimension,
            k=k,
            skip_own_id=skip_own_id,
        )

    def _probes(self, queries: Vectors, depth: int, shard_size: int) -> DataFrame:
        """Return one row per query and shard, listing the ``cells`` to probe in that shard."""
        codebooks = self.codebooks
        sizes = self.cell_sizes
        dimension = self.entries.dimension

        def generate_probes(batches: Batches) -> Batches:
            cell_offsets = lengths_to_offsets(sizes)
            size_list = sizes.tolist()
            first_shard = cell_offsets[:-1] // shard_size
            n_shards = (cell_offsets[1:] - 1) // shard_size - first_shard + 1
            for batch in batches:
                for query_slice in iter_slices(0, len(batch), _QUERY_BATCH_SIZE):
                    vectors = to_matrix(batch["embedding"][query_slice], dimension)
                    cells_by_query = [
                        _select_probe_cells(
                            codebooks.nearest_cells(v), size_list, depth
                        )
                        for v in vectors
                    ]
                    yield _route_queries_to_shards(
                        batch[query_slice], cells_by_query, first_shard, n_shards
                    )

        schema = (
            "vec_id bigint, embedding array<double>, shard bigint, cells array<int>"
        )
        return map_batches(_cast_to_doubles(queries), generate_probes, schema)


def _cast_to_doubles(vectors: Vectors) -> DataFrame:
    return vectors.rows.select("vec_id", col("embedding").cast("array<double>"))


def _select_probe_cells(
    cells: Iterator[int], sizes: list[int], depth: int
) -> np.ndarray:
    """Select non-empty cells in order until they cover at least ``depth`` entries."""
    selected = []
    for cell in cells:
        if sizes[cell]:
            selected.append(cell)
            depth -= sizes[cell]
            if depth <= 0:
                break
    return np.array(selected, np.int32)


def _route_queries_to_shards(
    queries: pa.RecordBatch,
    cells_by_query: list[np.ndarray],
    first_shard: np.ndarray,
    n_shards: np.ndarray,
) -> pa.RecordBatch:
    cells = np.concatenate(cells_by_query)
    query_indices = np.repeat(
        np.arange(len(cells_by_query)),
        [len(query_cells) for query_cells in cells_by_query],
    )
    shards = concat_ranges(first_shard[cells], n_shards[cells])
    probe_keys = shards * len(cells_by_query) + np.repeat(
        query_indices, n_shards[cells]
    )
    order = np.argsort(probe_keys)
    offsets = run_offsets(probe_keys[order])
    shard, query_index = np.divmod(probe_keys[order[offsets[:-1]]], len(cells_by_query))
    cell_lists = pa.ListArray.from_arrays(
        offsets, np.repeat(cells, n_shards[cells])[order]
    )
    routed_queries = queries.take(query_index).append_column("shard", pa.array(shard))
    return routed_queries.append_column("cells", cell_lists)


def _rerank_cells(tile: TopKTile) -> None:
    """Score each cell's entries against the queries that probe it, using a matrix product."""
    entry_cells = tile.item_rows["cell"].to_numpy()
    entry_order = np.argsort(entry_cells)
    probe_cells = pc.list_flatten(tile.query_rows["cells"]).to_numpy()
    probe_queries = pc.list_parent_indices(tile.query_rows["cells"]).to_numpy()
    order = np.argsort(probe_cells)
    probe_cells = probe_cells[order]
    probe_queries = probe_queries[order]

    for start, stop in pairwise(run_offsets(entry_cells[entry_order])):
        cell = entry_cells[entry_order[start]]
        query_indices = probe_queries[
            probe_cells.searchsorted(cell) : probe_cells.searchsorted(cell, "right")
        ]
        vectors = tile.queries[query_indices]
        for entry_slice in iter_slices(
            start, stop, MAX_PAIRS_PER_BATCH // len(tile.queries)
        ):
            entry_indices = entry_order[entry_slice]
            rows, columns = np.nonzero(
                vectors @ tile.items[entry_indices].T
                >= tile.floor()[query_indices, None]
            )
            tile.offer(query_indices[rows], entry_indices[columns])


def _split_in_half(vectors: np.ndarray) -> list[np.ndarray]:
    return np.split(vectors, [vectors.shape[-1] // 2], axis=-1)


def _nearest_centroids(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    half_squared_norms = (centroids**2).sum(axis=1) / 2
    nearest = np.empty(len(points), np.int64)
    for rows in iter_slices(0, len(points), MAX_PAIRS_PER_BATCH // len(centroids)):
        nearest[rows] = (half_squared_norms - points[rows] @ centroids.T).argmin(axis=1)
    return nearest


def _k_means(
    points: np.ndarray, n_centroids: int, tolerance: float = 1e-3
) -> np.ndarray:
    """Run Lloyd's algorithm, initialising the centroids from distinct points.

    Stops when the relative improvement in error no longer exceeds ``tolerance``.
    """
    if not points.size:
        return np.zeros((1, points.shape[1]))
    centroids = np.random.default_rng(0).permutation(np.unique(points, axis=0))[
        :n_centroids
    ]
    last_error = np.inf
    while True:
        nearest = _nearest_centroids(points, centroids)
        error = ((points - centroids[nearest]) ** 2).sum()
        if not error < last_error * (1 - tolerance):
            return centroids
        sizes = np.bincount(nearest, minlength=len(centroids))[:, None]
        sums = np.stack(
            [np.bincount(nearest, values, len(centroids)) for values in points.T], 1
        )
        centroids, last_error = (
            np.where(sizes > 0, sums / np.maximum(sizes, 1), centroids),
            error,
        )
