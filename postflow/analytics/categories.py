"""Category popularity and trend reports."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    date_diff,
    desc,
    explode_outer,
    expr,
    get,
    grouping_id,
    isnotnull,
    lag,
    lit,
    map_from_entries,
    struct,
    try_divide,
    try_element_at,
    unix_date,
    year,
    zeroifnull,
)

from postflow.functions.periods import PERIODS, truncate_date, period_start, utc_date
from postflow.operators.events import deduplicate_events
from postflow.operators.ranking import top_k


def popularity(posts: DataFrame, periods: Sequence[str] = PERIODS) -> DataFrame:
    """Count posts per category by year, month, week and day, rolling up from daily counts."""
    daily_counts = posts.groupBy(
        utc_date("ingested_at").alias("day"), "category"
    ).count()
    period_starts = [
        truncate_date(col("day"), period).alias(period) for period in periods
    ]
    return (
        daily_counts.select("category", "count", *period_starts)
        .unpivot(["category", "count"], list(periods), "period", "period_start")
        .groupBy("period", "period_start", "category")
        .agg(F.sum("count").alias("n_posts"))
    )


def top_categories(posts: DataFrame, period: str = "year", k: int = 3) -> DataFrame:
    """Return the top ``k`` categories by post count in each period, breaking ties by name."""
    counts = (
        posts.where(isnotnull("category"))
        .groupBy(period_start("ingested_at", period).alias("period_start"), "category")
        .agg(count("*").alias("n_posts"))
    )
    ranked = top_k(counts, ["period_start"], [desc("n_posts"), "category"], k)
    return ranked.select("period_start", "rank", "category", "n_posts")


def follower_summary(
    posts: DataFrame, group_cols: Sequence[str] = ("category",)
) -> DataFrame:
    """Compute the count, sum, min, max and mean of the posts' follower counts per group."""
    # Sum as decimal to avoid 64-bit integer overflow.
    total = F.sum(col("follower_count").cast("decimal(28, 0)"))
    n_non_null = count("follower_count")
    return posts.groupBy(*group_cols).agg(
        count("*").alias("n_posts"),
        n_non_null.alias("n_with_followers"),
        total.alias("sum_followers"),
        F.min("follower_count").alias("min_followers"),
        F.max("follower_count").alias("max_followers"),
        try_divide(total.cast("double"), n_non_null).alias("avg_followers"),
    )


def media_type_rollup(posts: DataFrame) -> DataFrame:
    """Count posts, profiles and downloads by category and media type, with subtotals and total."""
    # Pre-aggregate to one row per profile and group, since the cube expands its input 4x.
    by_profile = posts.groupBy("category", "is_image_or_video", "poster_name").agg(
        count("*").alias("posts"), count_if(col("downloaded") == 1).alias("downloads")
    )
    levels = lit(["both", "category", "media", "total"])
    return (
        by_profile.cube("category", "is_image_or_video")
        .agg(
            get(levels, grouping_id().cast("int")).alias("level"),
            F.sum("posts").alias("n_posts"),
            count_distinct("poster_name").alias("n_profiles"),
            F.sum("downloads").alias("n_downloaded"),
        )
        .select(
            "level",
            "category",
            "is_image_or_video",
            "n_posts",
            "n_profiles",
            "n_downloaded",
        )
        .withColumn("download_rate", col("n_downloaded") / col("n_posts"))
    )


def monthly_trend(posts: DataFrame) -> DataFrame:
    """Compute monthly post count, share, change and YTD total per category, zero-filling gaps."""
    counts = (
        posts.where(isnotnull("category"))
        .groupBy("category", period_start("ingested_at", "month").alias("month_start"))
        .agg(count("*").alias("n_posts"))
    )
    # Fill gaps with lookups in a month-to-count map, whose size is bounded by the number of months.
    counts_by_month = map_from_entries(collect_list(struct("month_start", "n_posts")))
    totals = counts.groupBy("month_start").agg(F.sum("n_posts").alias("n_posts"))
    all_months = expr("sequence(min(month_start), max(month_start), INTERVAL 1 MONTH)")
    calendar = totals.select(
        struct(all_months.alias("months"), counts_by_month.alias("totals"))
    )

    month = col("month_start")
    n_posts = col("n_posts")
    category_window = Window.partitionBy("category").orderBy(month)
    ytd_window = Window.partitionBy("category", year(month)).orderBy(month)
    return (
        counts.groupBy("category")
        .agg(counts_by_month.alias("own"))
        .withColumn("calendar", calendar.scalar())
        .withColumn("month_start", explode_outer("calendar.months"))
        .select(
            "category",
            month,
            zeroifnull(try_element_at("own", month)).alias("n_posts"),
            try_element_at("calendar.totals", month).alias("month_total"),
        )
        .select(
            "category",
            month,
            n_posts,
            (n_posts / col("month_total")).alias("post_share"),
            (n_posts - lag(n_posts).over(category_window)).alias("post_change"),
            F.sum(n_posts).over(ytd_window).alias("year_to_date"),
        )
    )


def spike_days(
    events: DataFrame, baseline_days: int = 28, factor: int = 3, min_events: int = 5
) -> DataFrame:
    """Find days when a category's event count exceeds ``factor`` times its trailing daily mean.

    The archive's first ``baseline_days`` days are excluded because their baseline is incomplete.
    """
    day = col("ingest_date")
    n_events = col("n_events")
    archive_start_date = events.select(utc_date(F.min("ingested_at"))).scalar()
    category_window = Window.partitionBy("category").orderBy(unix_date(day))
    baseline_window = category_window.rangeBetween(-baseline_days, -1)
    return (
        deduplicate_events(
            events.where(isnotnull("category")), "category", "ingested_at"
        )
        .groupBy("category", utc_date("ingested_at").alias("ingest_date"))
        .agg(count("*").alias("n_events"))
        .withColumn("n_before", zeroifnull(F.sum(n_events).over(baseline_window)))
        .where(
            (n_events >= min_events)
            & (n_events * baseline_days > col("n_before") * factor)
        )
        .where(date_diff(day, archive_start_date) >= baseline_days)
        .select(
            "category",
            day,
            n_events,
            (col("n_before") / baseline_days).alias("baseline"),
        )
    )
