"""Blocking for the Jaccard self-join: cluster the corpus so that no similar pair spans clusters.

Tiles then only need to cover each cluster. Both steps use the part signatures from
:meth:`Similarity.divisions`, and neither produces false negatives.
"""

from functools import partial
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    inline,
    length,
    row_number,
    size,
    xxhash64,
    zeroifnull,
)

from postflow.llm.arrays import chain, hash_columns, factorize_hashes, sorted_distinct
from postflow.llm.buckets import BLOCK_SCHEMA, Buckets, add_up
from postflow.llm.shingles import Similarity
from postflow.llm.storage import spread_join
from postflow.llm.tasks import Batches, map_batches, text_slices

_SLICE_BYTES = 4 << 20
# Estimates used only for bucket sizing. A text has about two parts per shingle of slack, and is
# assumed to have at least two per _MAX_BYTES_PER_SLACK bytes.
_BYTES_PER_WORD = 6
_MAX_BYTES_PER_SLACK = 64
_SHARED_PARTS_FRACTION = 1 / 4
# The lowest bit of a record's signature flags it as already known to occur more than once.
_REPEATED_FLAG = np.uint64(1)


def find_duplicate_candidates(texts: DataFrame, similarity: Similarity) -> DataFrame:
    """Return the ``doc_id`` of each text with enough shared parts to have a near-duplicate.

    A text with more unique parts than its slack allows cannot match any other. This prunes most
    texts, even those that share long passages, so their shingles are never stored or shuffled.
    """
    spark = texts.sparkSession
    (n_bytes,) = texts.agg(
        zeroifnull(F.sum(length("text") + _MAX_BYTES_PER_SLACK))
    ).first()
    slack = max(
        similarity.slack(n_bytes // _BYTES_PER_WORD), n_bytes // _MAX_BYTES_PER_SLACK
    )
    part_buckets = Buckets.sized(
        spark, 2 * slack, itemgetter(0), _salt_repeated_signatures
    )
    n_shared = 2 * slack * _SHARED_PARTS_FRACTION
    doc_buckets = Buckets.sized(
        spark, n_shared, _hash_doc_ids, partial(add_up, n_keys=2)
    )

    def emit_parts(batches: Batches) -> Batches:
        for batch in batches:
            for rows, chunk in text_slices(batch["text"], _SLICE_BYTES):
                yield part_buckets.deal(
                    _build_part_records(batch["doc_id"][rows], chunk, similarity)
                )

    def count_shared(_: int, records: np.ndarray) -> pa.RecordBatch:
        return doc_buckets.deal(_find_shared_parts(records))

    # A repeated signature's bucket depends on its slice, so task retries must slice identically.
    parts = map_batches(
        texts.sortWithinPartitions("doc_id", "text"), emit_parts, BLOCK_SCHEMA
    )
    shared_counts = part_buckets.gather(parts, count_shared, BLOCK_SCHEMA, n_fields=3)
    return doc_buckets.gather(
        shared_counts, _filter_by_shared_parts, "doc_id bigint", n_fields=3
    )


def prefix_filter_edges(sets: DataFrame, n_signatures: int) -> DataFrame:
    """Return ``source``-``target`` edges connecting all similar sets, with few false positives.

    With parts sorted by frequency, the first part that two similar sets share is among the first
    ``slack + 1`` of both. Each set gets an edge to the minimum ``doc_id`` containing each of these
    prefix parts, so a frequent part costs one edge per set and is only used by sets with nothing
    rarer. ``rarest`` is the minimum frequency of the parts that produced an edge.
    """
    parts = sets.select("doc_id", "digest", inline("divisions")).select(
        "doc_id",
        xxhash64("digest", size("signatures")).alias("division"),
        "slack",
        explode("signatures").alias("signature"),
    )
    signature_stats = parts.groupBy("signature").agg(
        count("*").alias("n"), F.min("doc_id").alias("least")
    )
    frequency_window = Window.partitionBy("doc_id", "division").orderBy(
        "n", "signature"
    )
    return (
        spread_join(parts, signature_stats, ["signature"], ["division"], n_signatures)
        .withColumn("place", row_number().over(frequency_window))
        .where("place <= slack + 1")
        .groupBy(col("doc_id").alias("source"), col("least").alias("target"))
        .agg(F.min("n").alias("rarest"))
    )


def _build_part_records(
    doc_ids: pa.Array, texts: list[bytes], similarity: Similarity
) -> np.ndarray:
    """Build a (signature, doc id, shared parts required to match) record per non-empty part."""
    signatures = [np.zeros(0, np.uint64)]
    doc_fields = [(0, 0)]
    for doc_id, shingles in zip(doc_ids.to_pylist(), similarity.sets_of(texts)):
        for parts in similarity.divisions(shingles):
            non_empty = parts.signatures[parts.is_filled] & ~_REPEATED_FLAG
            min_shared = len(non_empty) - parts.slack
            signatures.append(
                non_empty if min_shared > 0 else non_empty[:1] | _REPEATED_FLAG
            )
            doc_fields.append((doc_id, max(min_shared, 1)))
    repeated = np.repeat(
        np.int64(doc_fields).T, [len(sigs) for sigs in signatures], axis=1
    )
    return np.vstack([np.concatenate(signatures), repeated.astype(np.uint64)])


def _salt_repeated_signatures(records: np.ndarray) -> np.ndarray:
    """Flag signatures that repeat within ``records`` and salt them across buckets to avoid skew.

    One placeholder record, with a required count of 0, keeps each original signature so that other
    documents containing it still detect it as shared.
    """
    distinct, codes = factorize_hashes(records[0])
    is_repeated = np.bincount(codes) > 1
    indices = np.flatnonzero(is_repeated[codes])
    placeholders = np.zeros((len(records), np.count_nonzero(is_repeated)), np.uint64)
    placeholders[0] = distinct[is_repeated]
    salted = np.hstack([records, placeholders])
    salted[0, indices] = (
        chain(records[0, indices], records[1, indices]) | _REPEATED_FLAG
    )
    return salted


def _find_shared_parts(records: np.ndarray) -> np.ndarray:
    """Return a (doc id, shared parts required, 1) record per part that occurs more than once."""
    signatures, _, min_shared = records
    _, codes = factorize_hashes(signatures)
    is_shared = (
        (np.bincount(codes)[codes] > 1) | (signatures & _REPEATED_FLAG > 0)
    ) & (min_shared > 0)
    return np.vstack([records[1:], is_shared]).compress(is_shared, axis=1)


def _hash_doc_ids(counts: np.ndarray) -> np.ndarray:
    return hash_columns(counts[:1])


def _filter_by_shared_parts(_: int, counts: np.ndarray) -> pa.RecordBatch:
    doc_ids, min_shared, n_shared = add_up(counts, n_keys=2)
    return pa.record_batch(
        {"doc_id": sorted_distinct(doc_ids[n_shared >= min_shared]).view(np.int64)}
    )
