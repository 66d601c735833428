"""Segments of profiles that post in a similar mix of categories."""

import math

from pyspark.ml.clustering import KMeans
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_sort,
    broadcast,
    col,
    collect_list,
    expr,
    lit,
    struct,
    transform,
)

from postflow.models.features import UNBOUNDED_MAX_ITER, sparse_vector
from postflow.operators.joins import salted_join
from postflow.operators.positions import number_rows
from postflow.workspace import materialize, materialize_counted

PROFILES_PER_TASK = 10_000
SEED = 1


def segment_profiles(
    posts: DataFrame, n_segments: int = 8, min_posts: int = 3
) -> DataFrame:
    """Each profile's ``segment`` by k-means, with the ``squared_distance`` to its mean mix.

    A profile's mix is its share of posts in each category, as a sparse vector with a dimension for
    every category there is.
    """
    known = posts.dropna(subset=["poster_name", "category"])
    counts = materialize(
        known.groupBy("poster_name", "category").count(), "category-counts"
    )
    segments = materialize(_cluster_profiles(counts, n_segments, min_posts), "segments")

    share = (col("count") / col("n_posts")).alias("share")
    shares = counts.join(segments, "poster_name").select(
        *segments.columns, "category", share
    )
    # A profile's shares add up to 1, so those of a segment add up to its number of profiles.
    sums = shares.groupBy("segment", "category").agg(F.sum("share").alias("total"))
    norms = sums.groupBy("segment").agg(
        F.round(F.sum("total")).alias("size"), F.sum(col("total") ** 2).alias("squares")
    )
    means = sums.join(broadcast(norms), "segment").selectExpr(
        "segment",
        "category",
        "total / size AS mean",
        "squares / size / size AS mean_norm",
    )
    # |x - m|^2 = |m|^2 + the sum of x (x - 2m) over the categories that the profile has.
    distance = expr("greatest(max(mean_norm) + sum(share * (share - 2 * mean)), 0D)")
    return (
        salted_join(shares, means, ["segment", "category"], ["poster_name"])
        .groupBy(*segments.columns)
        .agg(distance.alias("squared_distance"))
    )


def _cluster_profiles(counts: DataFrame, n_segments: int, min_posts: int) -> DataFrame:
    dimensions = number_rows(counts.select("category").distinct(), ["category"])
    entries = array_sort(collect_list(struct("position", "count")))
    mixes = materialize_counted(
        salted_join(counts, dimensions.rows, ["category"], ["poster_name"])
        .groupBy("poster_name")
        .agg(F.sum("count").alias("n_posts"), entries.alias("mix"))
        .where(col("n_posts") >= min_posts),
        "category-mixes",
    )
    if not mixes.count:
        return mixes.rows.select("poster_name", "n_posts", lit(0).alias("segment"))

    # The first centres are drawn task by task. A layout that depends on the data alone makes that
    # draw, and so the grouping, the same on every cluster.
    shares = transform("mix.count", lambda count: count / col("n_posts"))
    laid_out = (
        mixes.rows.repartition(
            math.ceil(mixes.count / PROFILES_PER_TASK), "poster_name"
        )
        .sortWithinPartitions("poster_name")
        .withColumn(
            "features", sparse_vector(dimensions.count, col("mix.position"), shares)
        )
    )
    k_means = KMeans(
        k=n_segments, seed=SEED, maxIter=UNBOUNDED_MAX_ITER, predictionCol="segment"
    )
    return (
        k_means.fit(laid_out)
        .transform(laid_out)
        .select("poster_name", "n_posts", "segment")
    )
