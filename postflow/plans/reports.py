"""Batch reports on the categories, profiles, tags and images in the archive."""

from pyspark.sql import DataFrame, SparkSession

from postflow.analytics import (
    categories,
    estimates,
    images,
    profiles,
    reconciliation,
    tags,
)
from postflow.plans.inputs import InputTables
from postflow.sources.tables import ParquetTable
from postflow.workspace import new_work_path


def category_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count posts per category by year, month, week and day.

    Each post is counted once per ``period`` granularity, using the timestamp and category of its
    latest event. Posts with a null category form a separate group.
    """
    return categories.popularity(InputTables(spark, data_dir).posts())


def top_categories_of_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three categories for each year.

    Categories are ranked by post count, then by name. Each post is counted once, using its latest
    event, and posts with a null category are excluded.
    """
    return categories.top_categories(InputTables(spark, data_dir).posts())


def batch_live_merged_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute yearly category popularity across archived and live events, deduplicated by post.

    ``n_batch_posts`` is the count from the archive alone. ``n_posts`` can be lower, since a re-send
    may move a post to another year or category.
    """
    inputs = InputTables(spark, data_dir)
    return reconciliation.merged_popularity(inputs.events(), inputs.live_events())


def category_follower_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the post count and the sum, min, max and mean follower count per category.

    Every post with a valid follower count is included, so profiles are weighted by post count.
    """
    return categories.follower_summary(InputTables(spark, data_dir).posts())


def category_media_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate posts, profiles and download success by category and media type, with subtotals.

    ``level`` is ``both``, ``category``, ``media`` or ``total``, and distinguishes subtotal rows
    from groups with a null key.
    """
    return categories.media_type_rollup(InputTables(spark, data_dir).posts())


def category_monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each category's monthly post count, share, change and year-to-date total.

    Every category has a row for every month of the archive, so a month without posts appears as a
    drop to zero rather than a missing row.
    """
    return categories.monthly_trend(InputTables(spark, data_dir).posts())


def category_spike_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect days on which a category's event volume spiked relative to the previous four weeks.

    A spike has at least five events and more than three times the ``baseline``, which is the mean
    daily count over those weeks.
    """
    return categories.spike_days(InputTables(spark, data_dir).events())


def top_profiles_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten profiles to recommend in each category.

    Profiles are ranked by maximum follower count within the category, then by event count, then
    by name.
    """
    return profiles.top_profiles(InputTables(spark, data_dir).events())


def profile_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each profile's activity, current follower count and main category.

    This table feeds the recommendations. ``followers`` is the latest valid follower count, and the
    main category is the one with the most distinct posts.
    """
    return profiles.summary(InputTables(spark, data_dir).events())


def profile_follower_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute month-over-month follower growth for each profile.

    Each month uses its latest valid follower count. ``gain`` and ``growth_rate`` are relative to
    ``previous_month``, the most recent earlier month with a valid count.
    """
    return profiles.follower_growth(InputTables(spark, data_dir).events())


def profile_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly profile retention by cohort.

    Profiles are grouped into cohorts by the month they first appeared. ``retention`` is the
    fraction of a cohort that is active ``months_since`` months later.
    """
    return profiles.cohort_retention(InputTables(spark, data_dir).events())


def top_tags_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most frequent tags in each category.

    Tags are ranked by post count, then by name. ``n_profiles`` shows whether a tag is widely used
    or driven by a single profile.
    """
    return tags.top_tags(InputTables(spark, data_dir).posts())


def trending_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten fastest-growing tags for each month.

    Tags are ranked by the increase in post count over the previous calendar month, then by name.
    """
    return tags.trending(InputTables(spark, data_dir).posts())


def tag_pair_affinity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the association strength of co-occurring tags.

    Returns one row per pair that appears on at least five posts. A ``lift`` above 1 means the tags
    co-occur more often than expected by chance, so one can be suggested for the other.
    """
    return tags.pair_affinity(InputTables(spark, data_dir).posts())


def tag_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect communities of related tags in the tag co-occurrence graph.

    Each community is labeled with its lexicographically smallest tag. An edge requires at least
    three shared posts, and isolated tags belong to no community. ``link_weight`` is the sum of the
    shared post counts over a tag's edges.
    """
    return tags.communities(InputTables(spark, data_dir).posts())


def similar_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of profiles with similar tag sets.

    Both profiles must have at least five tags and a Jaccard similarity of at least 0.5. The search
    may miss a few qualifying pairs, but the metrics of the returned pairs are exact.
    """
    return tags.similar_profiles(InputTables(spark, data_dir).posts())


def download_retry_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the media URLs to retry because no post has downloaded them yet.

    Returns one row per URL, with the number of pending posts and the oldest pending post. No
    downloads are performed.
    """
    return images.download_retries(InputTables(spark, data_dir).posts())


def reposted_images(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find images that appear in multiple posts, with their original poster and reach.

    Reach is measured in distinct posts, profiles and categories, so re-sending the same post does
    not count as a repost.
    """
    return images.reposts(InputTables(spark, data_dir).events())


def profile_influence_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score profile influence by running PageRank on the repost graph.

    Edges point from each reposter to the image's original poster, so influential reposters carry
    more weight. The algorithm runs for 20 iterations, and scores sum to 1.
    """
    return images.profile_pagerank(InputTables(spark, data_dir).events())


def repost_networks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of profiles linked by shared images.

    Returns one row per profile, with its component's lexicographically smallest name and size.
    Large components can indicate coordinated reposting.
    """
    return images.repost_components(InputTables(spark, data_dir).events())


def approx_active_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store a sketch per month and category, and estimate active profiles from the sketches alone.

    Returns each category's approximate distinct profile count by month, by year and for all time,
    typically accurate to within 1%.
    """
    sketches = ParquetTable(
        spark, new_work_path(spark, "sketches"), estimates.PROFILE_SKETCH_SCHEMA
    )
    sketches.replace(
        estimates.monthly_profile_sketches(InputTables(spark, data_dir).events())
    )
    return estimates.active_profiles(sketches.read())


def approx_follower_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper percentiles of follower counts per category.

    Unlike the mean, these are robust to outliers. Each estimate is an observed value, typically
    with a rank error of at most 0.1%.
    """
    return estimates.follower_quantiles(InputTables(spark, data_dir).posts())


def approx_frequent_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each year's most frequent tags with approximate counts.

    ``n_uses`` is the year's total number of tag occurrences. Every tag with at least 0.2% of that
    total is included, and none below 0.1%. The error in each count is at most 0.1% of the total.
    """
    return estimates.frequent_tags(InputTables(spark, data_dir).posts())
