"""Approximate aggregations using fixed-size sketches that each task builds before the shuffle."""

import math
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    count,
    expr,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    kll_sketch_agg_bigint,
    kll_sketch_get_quantile_bigint,
    lit,
)

from postflow.analytics.tags import explode_tags
from postflow.functions.fields import distinct_sketch
from postflow.functions.periods import truncate_date, period_start

PROFILE_SKETCH_SCHEMA = "month_start date, category string, sketch binary"
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

# Keeps the rank error below 0.001 with 99% confidence.
_QUANTILE_SKETCH_SIZE = 4096


def monthly_profile_sketches(events: DataFrame) -> DataFrame:
    """Build an HLL sketch of active profiles per month and category. Duplicates have no effect."""
    return (
        events.dropna(subset=["category", "poster_name"])
        .groupBy(period_start("ingested_at", "month").alias("month_start"), "category")
        .agg(distinct_sketch("poster_name").alias("sketch"))
    )


def active_profiles(sketches: DataFrame) -> DataFrame:
    """Merge sketches to estimate distinct profiles per category by month, year and all time."""
    month = col("month_start")
    period_starts = {
        "month": month,
        "year": truncate_date(month, "year"),
        "all": lit(None).cast("date"),
    }
    return (
        sketches.withColumns(period_starts)
        .unpivot(["category", "sketch"], list(period_starts), "period", "period_start")
        .groupBy("period", "period_start", "category")
        .agg(hll_sketch_estimate(hll_union_agg("sketch")).alias("approx_profiles"))
    )


def follower_quantiles(
    posts: DataFrame, quantiles: Mapping[str, float] = QUANTILES
) -> DataFrame:
    """Estimate follower count quantiles per category. Each estimate is an observed value."""
    sketch = kll_sketch_agg_bigint("follower_count", _QUANTILE_SKETCH_SIZE)
    estimates = (
        kll_sketch_get_quantile_bigint("sketch", lit(rank)).alias(name)
        for name, rank in quantiles.items()
    )
    return (
        posts.groupBy("category")
        .agg(count("follower_count").alias("n_posts"), sketch.alias("sketch"))
        .where(col("n_posts") > 0)
        .select("category", "n_posts", *estimates)
    )


def frequent_tags(
    posts: DataFrame, min_share: float = 0.002, tolerance: float = 0.001
) -> DataFrame:
    """Find all tags with at least ``min_share`` of a year's tag occurrences (heavy hitters).

    No tag below ``min_share - tolerance`` is returned. Counts come from a frequent-items sketch, so
    the long tail of rare tags is never shuffled. A sketch of m items has an error of at most
    3.5 / m of all occurrences; m is chosen so this bound is half the tolerance, and the threshold
    is the midpoint of the tolerance interval.
    """
    threshold = min_share - tolerance / 2
    sketch_size = math.ceil(3.5 / (tolerance / 2))
    # Upper bound on the number of tags whose true share is at least min_share - tolerance.
    max_tags = math.ceil(1 / (min_share - tolerance))
    heavy_hitters = expr(f"approx_top_k(tag, {max_tags}, {max(sketch_size, max_tags)})")
    posts_with_year = posts.withColumn(
        "period_start", period_start("ingested_at", "year")
    )
    return (
        explode_tags(posts_with_year, "period_start")
        .groupBy("period_start")
        .agg(count("*").alias("n_uses"), heavy_hitters.alias("leaders"))
        .select(
            "period_start", inline("leaders").alias("tag", "approx_posts"), "n_uses"
        )
        .where(col("approx_posts") >= col("n_uses") * threshold)
    )
