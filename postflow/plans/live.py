"""Streaming plans. Each processes the backlog into a new materialized view and returns its rows."""

from pyspark.sql import DataFrame, SparkSession

from postflow.plans.inputs import InputTables
from postflow.streaming import monitoring, posts, profiles
from postflow.streaming.request_delivery import (
    RequestDelivery,
    union_requests_and_records,
)
from postflow.streaming.sessions import PostingSessions
from postflow.workspace import new_work_path


def live_profile_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate event and follower counts by profile and hour.

    This view feeds real-time recommendations. Re-sent events are counted, and late events update
    the hour of their event time.
    """
    view = profiles.ProfilePopularity(spark, new_work_path(spark, "popularity"))
    return view.catch_up(InputTables(spark, data_dir).event_stream())


def live_top_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five profiles to recommend per one-hour window, sliding every 15 minutes.

    Profiles are ranked by maximum follower count in the window, then by event count, then by name.
    """
    view = profiles.TopProfiles(spark, new_work_path(spark, "top-profiles"))
    return view.catch_up(InputTables(spark, data_dir).event_stream())


def live_profile_gains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare live profiles with the archive to find new profiles and follower gains.

    ``followers`` and ``archived_followers`` are the latest valid counts in the topic and the
    archive, and ``gain`` is their difference. ``is_new`` flags profiles that are not in the
    archive.
    """
    inputs = InputTables(spark, data_dir)
    view = profiles.ProfileGains(spark, new_work_path(spark, "gains"), inputs.events())
    return view.catch_up(inputs.event_stream())


def live_posting_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each profile's events, starting a new session after a gap of over 30 minutes.

    Each session has its first and last event times, event count and distinct post count. A high
    ratio of events to posts suggests that a profile is spamming the feed.
    """
    view = PostingSessions(spark, new_work_path(spark, "sessions"))
    return view.catch_up(InputTables(spark, data_dir).event_stream())


def live_latest_post_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the latest event per post, without letting out-of-order events overwrite newer data.

    Each row has the serving and envelope columns of the post's latest event, plus the post's event
    count.
    """
    view = posts.LatestPosts(spark, new_work_path(spark, "latest-posts"))
    return view.catch_up(InputTables(spark, data_dir).event_stream())


def live_resend_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate live events by content, dropping unchanged re-sends and keeping edits.

    An event is a duplicate if any earlier event matches it on all twelve cleaned fields.
    """
    view = posts.ResendFilter(spark, new_work_path(spark, "first-sends"))
    return view.catch_up(InputTables(spark, data_dir).event_stream())


def live_category_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain running post counts by year and category, adjusting them as posts are updated.

    Each post is counted once, under the year and category of its latest event. Groups whose count
    drops to zero are removed.
    """
    view = posts.CategoryTotals(spark, new_work_path(spark, "category-totals"))
    return view.catch_up(InputTables(spark, data_dir).event_stream())


def live_approx_daily_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily event counts and approximate distinct counts of posts and profiles.

    Event counts are exact, and the distinct counts are typically accurate to within 1%.
    """
    view = monitoring.DailyReach(spark, new_work_path(spark, "reach"))
    return view.catch_up(InputTables(spark, data_dir).event_stream())


def live_ingest_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count hourly requests by validation outcome and flag high rejection rates.

    A request is accepted, is malformed or has invalid fields. ``alert`` is set when the rejection
    rate exceeds 20%, which usually indicates a faulty producer.
    """
    view = monitoring.IngestHealth(spark, new_work_path(spark, "ingest-health"))
    return view.catch_up(InputTables(spark, data_dir).request_stream())


def live_request_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each accepted request's post reached the topic within five minutes.

    ``n_matches`` counts the post's records in that window, and ``published_at`` is the timestamp of
    the first match. Unmatched requests are stored for retry.
    """
    inputs = InputTables(spark, data_dir)
    view = RequestDelivery(spark, new_work_path(spark, "request-delivery"))
    return view.catch_up(
        union_requests_and_records(inputs.request_stream(), inputs.topic().subscribe())
    )
