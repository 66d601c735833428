"""Shared vector search utilities: input validation, tiling, and per-query top-k tracking."""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    forall,
    lit,
    pmod,
    sequence,
    size,
    xxhash64,
)
from pyspark.sql.types import IntegralType

from postflow.llm.arrays import concat_ranges
from postflow.llm.storage import store
from postflow.llm.tasks import prepare_workers
from postflow.operators.ranking import top_k

# Approximate number of item and query vector components per tile: 32 MB and 8 MB.
ITEM_VALUES_PER_TILE = 1 << 22
QUERY_VALUES_PER_TILE = 1 << 20
# A task compares this many pairs at once.
MAX_PAIRS_PER_BATCH = 1 << 21

_TILE_KEYS = ("shard", "query_block")
_INT64_INFO = np.iinfo(np.int64)


@dataclass(frozen=True)
class Vectors:
    """Materialized ``vec_id`` and ``embedding`` rows, with their count and maximum dimension."""

    rows: DataFrame
    count: int
    dimension: int

    @classmethod
    def of(cls, rows: DataFrame) -> "Vectors":
        """Validate, deduplicate and materialize vectors for search; other columns are ignored.

        Drops rows with a null id, and vectors that are null or contain a null, NaN or infinite
        component. For duplicate ids, the lexicographically smallest vector is kept. Shorter
        vectors are treated as zero-padded. Integral components are cast to 64-bit integers, and
        all others to doubles.
        """
        is_integral = isinstance(
            rows.select("embedding").schema[0].dataType.elementType, IntegralType
        )
        vector = col("embedding").cast(
            "array<bigint>" if is_integral else "array<double>"
        )
        typed_df = rows.select(col("vec_id").cast("bigint"), vector)
        valid_df = typed_df.where(
            col("vec_id").isNotNull() & is_finite(col("embedding"))
        )
        deduplicated_df = top_k(valid_df, ["vec_id"], ["embedding"], 1).drop("rank")
        materialized = store(
            deduplicated_df, "vectors", dimension=F.max(size("embedding"))
        )
        return cls(
            materialized.rows,
            materialized.count,
            materialized.measures["dimension"] or 1,
        )

    def where(self, condition: Column) -> "Vectors":
        """Return the vectors that satisfy ``condition``."""
        filtered_df = self.rows.where(condition)
        return replace(self, rows=filtered_df, count=filtered_df.count())

    def rows_per_shard(self) -> int:
        """Return a shard size small enough to fit in a tile and to give each core a shard."""
        cores = self.rows.sparkSession.sparkContext.defaultParallelism
        return max(
            1,
            min(ITEM_VALUES_PER_TILE // self.dimension, math.ceil(self.count / cores)),
        )


def is_finite(vector: Column) -> Column:
    """Return whether a vector is non-null and all its components are finite."""
    return forall(vector, lambda value: F.abs(value) < math.inf).eqNullSafe(True)


def to_matrix(
    vectors: pa.Array | pa.ChunkedArray, dimension: int, kind=float
) -> np.ndarray:
    """Build a matrix with one row per vector, zero-padded or truncated to ``dimension`` columns."""
    lengths = pc.list_value_length(vectors).to_numpy()
    matrix = np.zeros((len(lengths), lengths.max(initial=dimension)), kind)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = pc.list_flatten(
        vectors
    ).to_numpy()
    return np.ascontiguousarray(matrix[:, :dimension])


def paired_products(
    left: np.ndarray,
    right: np.ndarray,
    left_indices: np.ndarray,
    right_indices: np.ndarray,
) -> np.ndarray:
    """Compute inner products of row pairs. Unlike in a matrix product, equal pairs tie exactly."""
    products = np.empty(len(left_indices), left.dtype)
    for batch in iter_slices(0, len(products), (1 << 16) // left.shape[1]):
        products[batch] = (left[left_indices[batch]] * right[right_indices[batch]]).sum(
            axis=1
        )
    return products


def iter_slices(start: int, stop: int, length: int) -> Iterator[slice]:
    """Split the range from ``start`` to ``stop`` into slices of ``length`` (at least 1)."""
    length = max(length, 1)
    return (
        slice(offset, min(offset + length, stop))
        for offset in range(start, stop, length)
    )


class TopKTile:
    """A block of queries and items that tracks the top ``k`` candidate items for each query.

    ``queries`` and ``items`` are doubles. If both sides hold integers, the scores are integers too.
    """

    def __init__(
        self,
        queries: pa.Table,
        items: pa.Table,
        dimension: int,
        k: int,
        skip_own_id: bool,
    ):
        self.query_rows, self.item_rows = queries, items
        self.queries = to_matrix(queries["embedding"], dimension)
        self.items = to_matrix(items["embedding"], dimension)
        self._query_ids = queries["vec_id"].to_numpy()
        self._item_ids = items["vec_id"].to_numpy()
        self._k, self._skip_own_id = k, skip_own_id
        self._operands = (self.queries, self.items)
        min_score = -np.inf
        embeddings = [rows["embedding"] for rows in (queries, items)]
        if all(pa.types.is_integer(column.type.value_type) for column in embeddings):
            self._operands = [
                to_matrix(column, dimension, np.int64) for column in embeddings
            ]
            min_score = _INT64_INFO.min
        self._kth_score = np.full(len(self.queries), min_score)
        self._kth_id = np.full(len(self.queries), _INT64_INFO.max)
        self._lowest = min_score
        max_item_norm = np.linalg.norm(self.items, axis=1).max(initial=0)
        self._rounding = 1e-12 * max_item_norm * np.linalg.norm(self.queries, axis=1)
        self._matches = [
            (np.zeros(0, np.int64), np.zeros(0, np.int64), np.full(0, min_score))
        ]
        self._n_unranked = 0

    def floor(self) -> np.ndarray:
        """Return a lower bound on each query's top-k scores, allowing for rounding error."""
        return np.where(
            self._kth_score > self._lowest, self._kth_score - self._rounding, -np.inf
        )

    def offer(self, query_indices: np.ndarray, item_indices: np.ndarray) -> None:
        """Score candidate (query, item) pairs exactly, and keep those that may be in the top k."""
        if self._skip_own_id:
            not_self_match = (
                self._query_ids[query_indices] != self._item_ids[item_indices]
            )
            query_indices = query_indices[not_self_match]
            item_indices = item_indices[not_self_match]
        ids = self._item_ids[item_indices]
        kth_scores = self._kth_score[query_indices]
        scores = self._scores(query_indices, item_indices)
        is_better = (scores > kth_scores) | (scores == kth_scores) & (
            ids < self._kth_id[query_indices]
        )
        self._matches.append(
            (query_indices[is_better], ids[is_better], scores[is_better])
        )
        self._n_unranked += np.count_nonzero(is_better)
        if self._n_unranked >= self._k * len(self.queries) // 2:
            self._keep_best()

    def best(self) -> pa.Table:
        """Return the top ``k`` matches for each query, with ties going to the smaller id."""
        self._keep_best()
        query_indices, ids, scores = self._matches[0]
        return pa.table(
            {"query_id": self._query_ids[query_indices], "vec_id": ids, "score": scores}
        )

    def _scores(
        self, query_indices: np.ndarray, item_indices: np.ndarray
    ) -> np.ndarray:
        scores = paired_products(*self._operands, query_indices, item_indices)
        if scores.dtype == np.int64:
            float_scores = paired_products(
                self.queries, self.items, query_indices, item_indices
            )
            (
                scores[float_scores >= _INT64_INFO.max],
                scores[float_scores <= _INT64_INFO.min],
            ) = (_INT64_INFO.max, _INT64_INFO.min)
        return scores

    def _keep_best(self) -> None:
        query_indices, ids, scores = map(np.concatenate, zip(*self._matches))
        order = np.lexsort((ids, -scores, query_indices))
        ranks = concat_ranges(0, np.bincount(query_indices))
        kth = order[ranks == self._k - 1]
        top_indices = order[ranks < self._k]
        self._kth_score[query_indices[kth]], self._kth_id[query_indices[kth]] = (
            scores[kth],
            ids[kth],
        )
        self._matches, self._n_unranked = [
            (query_indices[top_indices], ids[top_indices], scores[top_indices])
        ], 0


def search_shards(
    queries_df: DataFrame,
    items_df: DataFrame,
    search: Callable[[TopKTile], None],
    *,
    queries_per_shard: int,
    dimension: int,
    k: int,
    skip_own_id: bool,
) -> DataFrame:
    """Run ``search`` on the queries and items of each ``shard``, and merge the top-k matches.

    A shard's queries are split into blocks of bounded size, and its items are replicated to each
    block. Neither side is broadcast, and each tile outputs at most ``k`` rows per query.
    """
    if k < 1:
        raise ValueError("k must be positive")
    n_blocks = max(
        1, math.ceil(queries_per_shard * max(dimension, 3 * k) / QUERY_VALUES_PER_TILE)
    )
    query_block = pmod(xxhash64("vec_id", lit("block")), lit(n_blocks)).cast("int")
    all_blocks = explode(sequence(lit(0), lit(n_blocks - 1)))

    def search_tile(query_rows: pa.Table, item_rows: pa.Table) -> pa.Table:
        tile = TopKTile(query_rows, item_rows, dimension, k, skip_own_id)
        if len(query_rows) and len(item_rows):
            search(tile)
        return tile.best()

    both_integral = all(
        dict(df.dtypes)["embedding"] == "array<bigint>" for df in (queries_df, items_df)
    )
    schema = f"query_id bigint, vec_id bigint, score {'bigint' if both_integral else 'double'}"
    prepare_workers(items_df.sparkSession)
    matches_df = (
        queries_df.withColumn("query_block", query_block)
        .groupBy(*_TILE_KEYS)
        .cogroup(items_df.withColumn("query_block", all_blocks).groupBy(*_TILE_KEYS))
        .applyInArrow(search_tile, schema)
    )
    ranked_df = top_k(matches_df, ["query_id"], [desc("score"), "vec_id"], k)
    return ranked_df.select("query_id", "rank", "vec_id", "score")
