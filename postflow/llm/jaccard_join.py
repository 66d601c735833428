"""Exact self-join of a corpus on the Jaccard similarity of word shingles.

Sets are grouped into bands by size, and each pair of adjacent bands is split into tiles of bounded
size. Within a tile, bitmaps prune most pairs before their sorted shingles are intersected. Tiles
only cover the clusters from :mod:`postflow.llm.blocking`, and identical texts are deduplicated.
"""

import math
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    flatten,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    sha2,
    shiftleft,
    size,
    unhex,
    xxhash64,
    zeroifnull,
)

from postflow.llm.blocking import find_duplicate_candidates, prefix_filter_edges
from postflow.llm.shingles import Similarity, find_similar_pairs_in_tile
from postflow.llm.storage import (
    find_components,
    find_min_reachable,
    spread_join,
    store,
    bloom_semi_join,
)
from postflow.llm.tasks import (
    Batches,
    map_batches,
    map_texts,
    text_bytes,
    text_slices,
    unique_column_name,
)
from postflow.operators.ranking import top_k
from postflow.session import get_shuffle_partitions
from postflow.workspace import MaterializedFrame

# Approximate limits on the shingles (16 MB) and sets in one side of a tile.
SHINGLES_PER_SIDE = 1 << 21
MAX_SETS_PER_SIDE = 2048
# Groups with more sets than this are worth splitting across tasks.
SMALL_SET_COUNT = 64

_LINK_SCHEMA = "source bigint, target bigint, n_shared bigint, n_union bigint"
_PARTITIONINGS_TYPE = pa.list_(
    pa.struct({"slack": pa.int32(), "signatures": pa.list_(pa.int64())})
)


class JaccardJoin:
    """A similarity self-join on the full ``text`` of documents, keyed by ``doc_id``.

    Rows with null or blank text, or a null id, never match. Rows that share an id are treated as
    one document with the matches of all its texts. Other columns are ignored, and empty input has
    no matches. Each intermediate result is materialized on first use and reused by all outputs.
    """

    def __init__(self, documents: DataFrame, similarity: Similarity = Similarity()):
        self._documents = documents
        self._similarity = similarity

    def copies(self) -> DataFrame:
        """Return the ``doc_id`` and ``representative`` of each exact duplicate.

        The representative is the minimum id with the same text.
        """
        texts = self._candidates.rows.select("doc_id", "digest")
        representatives = texts.groupBy("digest").agg(
            F.min("doc_id").alias("representative")
        )
        members = spread_join(
            texts, representatives, ["digest"], ["doc_id"], self._candidates.count
        )
        return members.where("representative < doc_id").select(
            "doc_id", "representative"
        )

    def pairs(self) -> DataFrame:
        """Return all similar pairs of representatives, with ``source`` less than ``target``.

        The similarity is ``n_shared / n_union``. The number of pairs is quadratic in the size of a
        near-duplicate group, which :meth:`components` avoids.
        """
        unmarked = self._sets.rows.withColumn("marked", lit(False))
        return self._compare(unmarked, among_unmarked=True, skip_connected=False)

    def components(self) -> DataFrame:
        """Return ``doc_id``, ``n_shingles`` and ``component_id`` (minimum reachable id) per row."""
        similarity = self._similarity

        def count_shingles(texts: list[bytes]) -> pa.Array:
            return pa.array(map(len, similarity.sets_of(texts)), pa.int64())

        sizes = map_texts(self._documents.sparkSession, count_shingles, "bigint").alias(
            "n_shingles"
        )
        return (
            self._documents.select("doc_id", sizes)
            .join(self._followers, "doc_id", "left")
            .withColumn("component_id", coalesce("component_id", "doc_id"))
        )

    def one_of_each_group(self) -> DataFrame:
        """Deduplicate the documents, keeping the minimum id in each connected component.

        All columns and all rows with a null id are preserved. Among rows that share an id, the one
        whose text sorts first is kept.
        """
        has_id = col("doc_id").isNotNull()
        rank_col = unique_column_name(self._documents, "rank")
        canonical = self._documents.where(has_id).join(
            self._followers, "doc_id", "left_anti"
        )
        deduped = top_k(
            canonical, ["doc_id"], [asc_nulls_last("text")], 1, rank_col
        ).drop(rank_col)
        return self._documents.where(~has_id).unionByName(deduped)

    @cached_property
    def _candidates(self) -> MaterializedFrame:
        """The texts that may have a match, each with its ``digest``."""
        with_id = self._documents.where(col("doc_id").isNotNull())
        texts = with_id.select(col("doc_id").cast("bigint"), text_bytes())
        ids = store(
            find_duplicate_candidates(texts, self._similarity), "candidate-ids"
        ).rows
        candidates = bloom_semi_join(texts, ids, "doc_id")
        return store(
            candidates.withColumn("digest", unhex(sha2("text", 256))), "candidates"
        )

    @cached_property
    def _shingles(self) -> MaterializedFrame:
        """The ``shingles`` and ``divisions`` of each candidate text, keyed by its minimum id."""
        distinct = top_k(self._candidates.rows, ["digest"], ["doc_id"], 1)
        sets = _shingle_texts(distinct, self._similarity).withColumn(
            "size", size("shingles")
        )
        n_signatures = zeroifnull(F.sum(size(flatten("divisions.signatures"))))
        return store(sets, "shingles", n_signatures=n_signatures)

    @cached_property
    def _sets(self) -> MaterializedFrame:
        """The ``size``, ``cluster`` and ``centrality`` of each set in a non-singleton cluster."""
        sets = self._shingles
        edges = store(
            prefix_filter_edges(sets.rows, sets.measures["n_signatures"]), "part-links"
        )
        clusters = find_components(edges).toDF("doc_id", "cluster", "cluster_size")
        centrality = (
            edges.rows.groupBy("source")
            .agg(F.min("rarest"))
            .toDF("doc_id", "centrality")
        )
        sizes = sets.rows.select("doc_id", "digest", "size")
        clustered = sizes.join(clusters, "doc_id").join(centrality, "doc_id")
        return store(clustered, "clusters", largest=zeroifnull(F.max("cluster_size")))

    @cached_property
    def _followers(self) -> DataFrame:
        """Each ``doc_id`` that is not the minimum of its component, with its ``component_id``.

        In a large cluster, all sets are first compared with a pivot, the most central set. Sets
        that match the pivot need not be compared with each other, so the near-duplicates of one
        text cost one comparison each.
        """
        sets = self._sets.rows
        edges = self.copies().toDF("source", "target")
        marked = sets.withColumn("marked", lit(False))
        if self._sets.measures["largest"] > SMALL_SET_COUNT:
            large_clusters = sets.where(col("cluster_size") > SMALL_SET_COUNT)
            pivots = top_k(
                large_clusters, ["cluster"], [desc("centrality"), "doc_id"], 1
            )
            pivot_edges = self._compare(
                _flag_sets(large_clusters, pivots.select("doc_id")),
                among_unmarked=False,
            )
            pivot_edges = store(pivot_edges.select("source", "target"), "spokes").rows
            matched_ids = pivot_edges.select(
                explode(array("source", "target")).alias("doc_id")
            )
            marked = _flag_sets(sets, matched_ids.distinct())
            edges = edges.union(pivot_edges)
        new_edges = self._compare(marked, among_unmarked=True).select(
            "source", "target"
        )
        return find_min_reachable(store(edges.union(new_edges), "links")).toDF(
            "doc_id", "component_id"
        )

    def _compare(
        self, sets: DataFrame, among_unmarked: bool, skip_connected: bool = True
    ) -> DataFrame:
        """Find matches between ``marked`` and unmarked sets, and optionally among unmarked sets."""
        similarity = self._similarity

        def compare_tile(tile: pa.Table) -> pa.Table:
            tile = tile.sort_by([("is_left", "descending"), ("doc_id", "ascending")])
            ids = tile["doc_id"].to_pylist()
            n_left = sum(tile["is_left"].to_pylist())
            shingles = [
                hashes.view(np.uint64) for hashes in tile["shingles"].to_numpy()
            ]
            edges = [
                (
                    *sorted((ids[a], ids[b])),
                    n_shared,
                    len(shingles[a]) + len(shingles[b]) - n_shared,
                )
                for a, b, n_shared in find_similar_pairs_in_tile(
                    shingles, n_left, similarity, skip_connected
                )
                if ids[a] != ids[b]
            ]
            columns = ["source", "target", "n_shared", "n_union"]
            return pa.table(list(np.int64(edges).reshape(-1, len(columns)).T), columns)

        banded = sets.withColumn("band", similarity.band(col("size")))
        assignments = _assign_sides(banded, self._sets.count, among_unmarked)
        tiled = _replicate_to_tiles(
            assignments.join(self._shingles.rows.select("digest", "shingles"), "digest")
        )
        return tiled.groupBy("cluster", "left", "right").applyInArrow(
            compare_tile, _LINK_SCHEMA
        )


def _shingle_texts(texts: DataFrame, similarity: Similarity) -> DataFrame:
    def shingle_batches(batches: Batches) -> Batches:
        for batch in batches:
            for rows, chunk in text_slices(batch["text"]):
                sets = list(similarity.sets_of(chunk))
                partitionings = [
                    [
                        (parts.slack, parts.signatures.view("i8"))
                        for parts in set_partitionings
                    ]
                    for set_partitionings in map(similarity.divisions, sets)
                ]
                yield (
                    batch.select(["doc_id", "digest"])[rows]
                    .append_column(
                        "shingles", pa.array([hashes.view("i8") for hashes in sets])
                    )
                    .append_column(
                        "divisions", pa.array(partitionings, _PARTITIONINGS_TYPE)
                    )
                )

    schema = (
        "doc_id bigint, digest binary, shingles array<bigint>, "
        "divisions array<struct<slack int, signatures array<bigint>>>"
    )
    return map_batches(texts, shingle_batches, schema)


def _flag_sets(sets: DataFrame, ids: DataFrame) -> DataFrame:
    flags = ids.withColumn("marked", lit(True))
    return sets.join(flags, "doc_id", "left").fillna({"marked": False})


def _assign_sides(sets: DataFrame, n_sets: int, among_unmarked: bool) -> DataFrame:
    """Assign each set a ``side``, with one row per range of sides it must be compared with.

    Each (cluster, band, marked) group is hash-partitioned into enough sides to bound task memory
    and, for large groups, to give every task some tiles.
    """
    group_keys = ["cluster", "band", "marked"]
    sides_for_memory = F.sum(col("size") / SHINGLES_PER_SIDE + 1 / MAX_SETS_PER_SIDE)
    sides_for_all_tasks = 2 * math.isqrt(get_shuffle_partitions(sets.sparkSession))
    sides_for_parallelism = least(
        count("*") / SMALL_SET_COUNT, lit(sides_for_all_tasks)
    )
    groups = sets.groupBy(*group_keys).agg(
        ceil(greatest(sides_for_memory, sides_for_parallelism)).alias("n_sides")
    )
    other_groups = groups.toDF("cluster", "other_band", "other_marked", "n_other_sides")
    mark_filter = (
        "NOT (marked AND other_marked)" if among_unmarked else "marked != other_marked"
    )
    group_pairs = groups.join(other_groups, "cluster").where(
        f"abs(band - other_band) <= 1 AND {mark_filter}"
    )

    side = _side_id("band", "marked", pmod(xxhash64("digest"), "n_sides"))
    return spread_join(sets, group_pairs, group_keys, ["digest"], n_sets).select(
        "cluster",
        "doc_id",
        "digest",
        side.alias("side"),
        _side_id("other_band", "other_marked", lit(0)).alias("first_other"),
        _side_id("other_band", "other_marked", col("n_other_sides") - 1).alias(
            "last_other"
        ),
    )


def _replicate_to_tiles(assignments: DataFrame) -> DataFrame:
    """Replicate each set to all its tiles. A tile is a pair of ``left`` and ``right`` sides."""
    return assignments.withColumn(
        "other", explode(sequence("first_other", "last_other"))
    ).select(
        "cluster",
        least("side", "other").alias("left"),
        greatest("side", "other").alias("right"),
        (col("side") <= col("other")).alias("is_left"),
        "doc_id",
        "shingles",
    )


def _side_id(band_col: str, marked_col: str, index: Column) -> Column:
    return shiftleft(2 * col(band_col) + col(marked_col).cast("bigint"), 32) + index
