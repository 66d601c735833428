"""Profile reports: recommendations, activity, follower growth and cohort retention."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    col,
    count,
    count_distinct,
    desc,
    desc_nulls_last,
    isnotnull,
    lag,
    month,
    struct,
    try_divide,
    when,
    year,
)

from postflow.functions.fields import latest_non_null
from postflow.functions.periods import period_start, utc_date
from postflow.operators.events import deduplicate_events
from postflow.operators.ranking import top_k


def popularity_aggregates() -> list[Column]:
    """Return the profile scoring aggregates shared by the batch and streaming paths."""
    return [
        count("*").alias("n_events"),
        F.max("follower_count").alias("max_followers"),
    ]


def popularity_order() -> list[Column]:
    """Return the sort order: most followers first, then most events, then by name."""
    return [desc_nulls_last("max_followers"), desc("n_events"), asc("poster_name")]


def top_profiles(events: DataFrame, k: int = 10) -> DataFrame:
    """Return the top ``k`` profiles to recommend in each category, ranked by popularity."""
    valid_events = events.dropna(subset=["category", "poster_name"])
    scores = (
        deduplicate_events(valid_events, "category", "poster_name", "follower_count")
        .groupBy("category", "poster_name")
        .agg(*popularity_aggregates())
    )
    ranked = top_k(scores, ["category"], popularity_order(), k)
    return ranked.select("category", "rank", "poster_name", "max_followers", "n_events")


def summary(events: DataFrame) -> DataFrame:
    """Summarise each profile's activity, latest follower count and top category by post count.

    To avoid skew, each aggregation first groups by profile and a secondary key. A high-volume
    profile is thus spread across tasks until it is reduced to one row per day or category.
    """
    valid_events = events.where(isnotnull("poster_name"))
    activity = (
        deduplicate_events(valid_events, "poster_name", "ingested_at", "follower_count")
        .groupBy("poster_name", utc_date("ingested_at"))
        .agg(
            count("*").alias("n_events"),
            F.min("ingested_at").alias("first_seen"),
            F.max("ingested_at").alias("last_seen"),
            latest_non_null("follower_count").alias("latest"),
        )
        .groupBy("poster_name")
        .agg(
            F.sum("n_events").alias("n_events"),
            count("*").alias("n_active_days"),
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
            F.max("latest")["follower_count"].alias("followers"),
        )
    )
    category = col("category")
    n_posts = col("n_posts")
    top_category = F.min(when(category.isNotNull(), struct(-n_posts, category)))
    group_cols = ["poster_name", "category"]
    post_stats = (
        valid_events.groupingSets([["poster_name"], group_cols], *group_cols)
        .agg(count_distinct("unique_id").alias("n_posts"))
        .groupBy("poster_name")
        # max() selects the profile's total, which is at least as large as any per-category count.
        .agg(
            F.max(n_posts).alias("n_posts"),
            top_category["category"].alias("main_category"),
        )
    )
    return activity.join(post_stats, "poster_name").select(
        "poster_name",
        "n_events",
        "n_posts",
        "n_active_days",
        "first_seen",
        "last_seen",
        "followers",
        "main_category",
    )


def follower_growth(events: DataFrame) -> DataFrame:
    """Compare each profile's last follower count per month with the previous month that has one."""
    profile_window = Window.partitionBy("poster_name").orderBy("month_start")
    previous_followers = lag("followers").over(profile_window)
    gain = col("followers") - previous_followers
    return (
        events.where(isnotnull("poster_name"))
        .groupBy(
            "poster_name", period_start("ingested_at", "month").alias("month_start")
        )
        .agg(latest_non_null("follower_count")["follower_count"].alias("followers"))
        .where(isnotnull("followers"))
        .select(
            "*",
            lag("month_start").over(profile_window).alias("previous_month"),
            gain.alias("gain"),
            try_divide(gain, previous_followers).alias("growth_rate"),
        )
    )


def cohort_retention(events: DataFrame) -> DataFrame:
    """Compute monthly profile retention, with cohorts defined by the month of the first post."""
    n_active = col("n_active")
    return (
        events.where(isnotnull("poster_name"))
        .select("poster_name", period_start("ingested_at", "month").alias("month"))
        .distinct()
        .withColumn(
            "cohort_month", F.min("month").over(Window.partitionBy("poster_name"))
        )
        .withColumn(
            "months_since", _month_number("month") - _month_number("cohort_month")
        )
        .groupBy("cohort_month", "months_since")
        .agg(count("*").alias("n_active"))
        # The whole cohort is active in its first month, so the maximum is the cohort size.
        .withColumn(
            "cohort_size", F.max(n_active).over(Window.partitionBy("cohort_month"))
        )
        .withColumn("retention", n_active / col("cohort_size"))
    )


def _month_number(date_col: str) -> Column:
    return year(date_col) * 12 + month(date_col)
