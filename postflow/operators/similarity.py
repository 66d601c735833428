"""Set similarity self-join that avoids an all-pairs comparison.

Sets that share a bucket become candidate pairs. Each rare item is its own bucket, and MinHash LSH
bands provide the buckets for sets that share only frequent items. Sketches then prune false
positives, and the remaining candidates are verified exactly. No set is ever collected into one row,
so a single very large set does not become a bottleneck.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    expr,
    greatest,
    least,
    lit,
    struct,
    try_divide,
    xxhash64,
)

from postflow.operators import minhash
from postflow.operators.joins import Salting, salted_join, tiled_join
from postflow.operators.stretches import Stretches, running_sum
from postflow.workspace import MaterializedFrame, materialize, materialize_counted

# An item with at most this many owners is considered rare.
RARE_ITEM_THRESHOLD = 16
# Buckets with more sets than this use prefix filtering instead of pairwise comparison.
SMALL_BUCKET = 256


def similar_sets(members: DataFrame, threshold: float, min_size: int = 1) -> DataFrame:
    """Find owner pairs ``a < b`` whose sets have Jaccard ``similarity`` of at least ``threshold``.

    ``members`` has the columns ``owner`` and ``item``, and may contain duplicates. About 1% of the
    pairs exactly at the threshold are missed; ``n_shared`` and ``similarity`` are exact.
    """
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must be above 0 and at most 1")
    counted_members = _with_owner_counts(members)
    owners = _assign_set_ids(counted_members, min_size)
    banding = minhash.Banding.choose(owners.count, threshold)
    buckets = _find_shared_buckets(
        counted_members.rows, owners.rows.where("owner = set_id"), banding, threshold
    )
    candidates = (
        _generate_candidate_pairs(buckets, counted_members, threshold)
        .where("(a.size, a.owner) < (b.size, b.owner)")
        .where(_ratio_at_least("a.size", "b.size", threshold))
        .where(minhash.may_be_similar("a.sketch", "b.sketch", threshold))
        .selectExpr(
            "a.owner AS a", "b.owner AS b", "a.size AS size_a", "b.size AS size_b"
        )
        .distinct()
    )
    return _expand_to_owner_pairs(
        _verify_candidates(candidates, counted_members.rows, threshold), owners.rows
    )


def _with_owner_counts(members: DataFrame) -> MaterializedFrame:
    """Deduplicate memberships and add each item's owner count as ``n_owners``."""
    distinct = materialize_counted(members.distinct(), "set-members")
    counts = distinct.rows.groupBy("item").agg(count("*").alias("n_owners"))
    counted_members = salted_join(
        distinct.rows, counts, ["item"], ["owner"], n_facts=distinct.count
    )
    return materialize_counted(counted_members, "counted-members")


def _assign_set_ids(members: MaterializedFrame, min_size: int) -> MaterializedFrame:
    """Summarize each owner's set and assign ``set_id``, the minimum owner with an identical set.

    Identical sets would collide in every bucket, so only one representative is searched.
    """
    # Signatures are wide, so partition the items by set first rather than shuffling signatures.
    partitioned = Salting(members.rows, ["owner"], ["item"], members.count).partitioned(
        members.rows
    )
    summaries = materialize_counted(
        partitioned.selectExpr(
            "*",
            "xxhash64(item) AS code",
            f"n_owners > {RARE_ITEM_THRESHOLD} AS popular",
        )
        .groupBy("owner")
        .agg(
            count("*").alias("size"),
            count_if("popular").alias("n_popular"),
            expr("array(bit_xor(code), bit_xor(xxhash64(1, item)))").alias("digest"),
            minhash.minhash_signature("code", in_bands="popular").alias("signature"),
        )
        .where(col("size") >= min_size),
        "set-summaries",
    )
    set_ids = summaries.rows.groupBy("digest").agg(F.min("owner").alias("set_id"))
    owners = salted_join(
        summaries.rows, set_ids, ["digest"], ["owner"], n_facts=summaries.count
    )
    return materialize_counted(
        owners.withColumn("sketch", minhash.b_bit_sketch("signature")), "sets"
    )


def _find_shared_buckets(
    members: DataFrame, sets: DataFrame, banding: minhash.Banding, threshold: float
) -> DataFrame:
    """Return a set's ``summary`` for each ``bucket`` it is in whose ``count`` is at least two."""
    rare_items = members.where(col("n_owners").between(2, RARE_ITEM_THRESHOLD))
    item_buckets = rare_items.selectExpr(
        "owner", "xxhash64(item) AS bucket", "n_owners AS count"
    )
    lsh_sets = sets.where(_ratio_at_least("n_popular", "size", threshold))
    bands = materialize_counted(banding.buckets(lsh_sets, "owner"), "bands")
    bucket_sizes = bands.rows.groupBy("bucket").count().where("count > 1")
    band_buckets = salted_join(
        bands.rows, bucket_sizes, ["bucket"], ["owner"], n_facts=bands.count
    )
    summary = struct("owner", "size", "sketch").alias("summary")
    return item_buckets.unionByName(band_buckets).join(
        sets.select("owner", summary), "owner"
    )


def _generate_candidate_pairs(
    buckets: DataFrame, members: MaterializedFrame, threshold: float
) -> DataFrame:
    """Return the summaries ``a`` and ``b`` of candidate pairs of sets that share a bucket."""
    is_large = col("count") > SMALL_BUCKET
    materialized = materialize_counted(buckets, "buckets", n_crowded=count_if(is_large))
    small_buckets = materialized.rows.where(~is_large).select("bucket", "summary")
    pairs = (
        small_buckets.toDF("bucket", "a")
        .join(small_buckets.toDF("bucket", "b"), "bucket")
        .select("a", "b")
    )
    if not materialized.measures["n_crowded"]:
        return pairs
    return pairs.union(
        _prefix_filter_candidates(materialized.rows.where(is_large), members, threshold)
    )


def _prefix_filter_candidates(
    large_buckets: DataFrame, members: MaterializedFrame, threshold: float
) -> DataFrame:
    """Generate candidates in large buckets by prefix filtering, which has no false negatives.

    A bucket is large because many sets contain the same frequent items. With each set's items
    sorted by ascending frequency, two similar sets must share an item in their prefixes.
    """
    set_sizes = large_buckets.select("owner", "summary.size").distinct()
    items = salted_join(
        members.rows, set_sizes, ["owner"], ["item"], n_facts=members.count
    )
    items = materialize(items, "crowded-items")
    ranges = Stretches.find(items, "owner", [col("n_owners"), xxhash64("item")])
    ranked = ranges.with_running(items, place=running_sum(lit(1)))

    # The overlap of two sets is bounded by the suffix that starts at their first shared item.
    max_overlap = col("size") - col("place") + 1
    prefixes = materialize(
        ranked.where(_ratio_at_least(max_overlap, "size", threshold)), "leading-items"
    )
    probe_prefixes = large_buckets.join(prefixes, "owner")
    index_prefixes = probe_prefixes.where(
        _ratio_at_least(max_overlap, 2 * col("size") - max_overlap, threshold)
    )
    join_keys = ["bucket", "item"]
    pairs = salted_join(
        probe_prefixes,
        index_prefixes.selectExpr(*join_keys, "summary AS a"),
        join_keys,
        ["owner"],
    )
    return pairs.selectExpr("a", "summary AS b")


def _verify_candidates(
    candidates: DataFrame, members: DataFrame, threshold: float
) -> DataFrame:
    """Filter by exact Jaccard similarity, looking up the smaller set's items in the larger set."""
    union_size = expr("size_a + size_b - n_shared")
    materialized = materialize(candidates, "candidates")
    return (
        tiled_join(
            materialized, members.selectExpr("owner AS a", "item"), "a", ("b", "item")
        )
        .join(members.selectExpr("owner AS b", "item"), ["b", "item"], "left_semi")
        .groupBy("a", "b", "size_a", "size_b")
        .agg(count("*").alias("n_shared"))
        .select(
            "a", "b", "n_shared", (col("n_shared") / union_size).alias("similarity")
        )
        .where(col("similarity") >= threshold)
    )


def _expand_to_owner_pairs(similar_pairs: DataFrame, owners: DataFrame) -> DataFrame:
    """Expand set pairs into owner pairs, including the owners of identical sets."""
    duplicates = owners.where("owner != set_id")
    self_pairs = duplicates.selectExpr(
        "set_id AS a", "set_id AS b", "size", "1D"
    ).distinct()
    owners_a, owners_b = (
        owners.selectExpr(f"set_id AS {side}", f"owner AS owner_{side}")
        for side in "ab"
    )
    set_pairs = materialize(similar_pairs.union(self_pairs), "similar-sets")
    with_owner_a = materialize(
        tiled_join(set_pairs, owners_a, "a", ("b", "owner_a")), "half-pairs"
    )
    return (
        tiled_join(with_owner_a, owners_b, "b", ("owner_a", "owner_b"))
        .where("a != b OR owner_a < owner_b")
        .select(
            least("owner_a", "owner_b").alias("a"),
            greatest("owner_a", "owner_b").alias("b"),
            "n_shared",
            "similarity",
        )
    )


def _ratio_at_least(
    numerator: Column | str, denominator: Column | str, threshold: float
) -> Column:
    return try_divide(numerator, denominator) >= threshold
