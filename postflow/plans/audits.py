"""Data quality, delivery and reconciliation audits."""

from pyspark.sql import DataFrame, SparkSession

from postflow.analytics import quality, reconciliation, transport
from postflow.plans.inputs import InputTables
from postflow.streaming.request_delivery import (
    match_requests,
    union_requests_and_records,
)
from postflow.workspace import materialize


def follower_count_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare follower counts parsed by the legacy and exact rules, and flag mismatches.

    Returns one row per distinct raw string with its event count, to show how changing the rule
    would affect a table.
    """
    return quality.follower_conversions(InputTables(spark, data_dir).raw_events())


def placeholder_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile placeholders, nulls and empty strings by field and month.

    ``missing_share`` is the fraction of events in which the field is null or a placeholder. Empty
    strings are counted separately because cleaning preserves them.
    """
    return quality.missing_values(InputTables(spark, data_dir).raw_events())


def value_rule_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find archived values that violate an unenforced rule or that cleaning would set to null.

    Returns one row per event and invalid field: a download flag other than 0 or 1, a media type
    other than image or video, an index that overflows 32 bits, or an unparseable follower count.
    """
    return quality.rule_violations(InputTables(spark, data_dir).raw_events())


def spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find case and padding variants of more frequent categories, profiles and media types.

    Each variant ``spelling`` is listed with its ``usual_spelling`` and the event counts of both, to
    show how much exact matching fragments the counts.
    """
    return quality.spelling_variants(InputTables(spark, data_dir).events())


def message_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the keys and JSON types observed on the topic, and when each was first seen.

    A row that is not ``expected`` means a producer has added, renamed or retyped a field.
    Malformed payloads are excluded.
    """
    return quality.schema_drift(InputTables(spark, data_dir).topic().read())


def archive_document_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find documents that are unparseable, stored under the wrong key or incomplete.

    ``problem`` is the first match among ``malformed``, ``no_id``, ``wrong_key`` and
    ``incomplete``. The batch load skips the first two kinds.
    """
    return quality.document_problems(InputTables(spark, data_dir).documents())


def stale_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored documents that do not match their post's latest archived event.

    ``problem`` is ``differs`` or ``not_archived``. Comparing ``modified_at`` with ``archived_at``
    shows which side is stale.
    """
    inputs = InputTables(spark, data_dir)
    return reconciliation.stale_documents(inputs.documents(), inputs.raw_events())


def topic_throughput(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report records and bytes per hour and partition, for topic sizing and skew detection.

    ``record_share`` is the partition's fraction of the hour's records, and ``max_bytes`` is the
    size of its largest payload.
    """
    return transport.throughput(InputTables(spark, data_dir).records())


def request_publish_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report hourly latency between accepting a request and publishing it to the topic.

    A request counts as published by its post's first record within five minutes. The mean and
    maximum latency cover only those requests.
    """
    inputs = InputTables(spark, data_dir)
    requests_and_records = union_requests_and_records(
        inputs.requests(), inputs.topic().read()
    ).drop("body")
    return transport.publish_latency(
        match_requests(materialize(requests_and_records, "sightings"))
    )


def archive_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the archive's consumer lag for each topic partition.

    Records past the maximum archived offset are pending. Their count, bytes and oldest timestamp
    indicate the size and urgency of the backlog.
    """
    inputs = InputTables(spark, data_dir)
    return transport.archive_lag(inputs.raw_events(), inputs.records())


def archive_offset_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find offset ranges missing from the archive, and how much of each the topic still retains.

    A gap lies between two archived offsets of a partition, whose timestamps are ``before_at`` and
    ``after_at``. ``n_recoverable`` counts the gap's records that are still on the topic.
    """
    inputs = InputTables(spark, data_dir)
    return transport.offset_gaps(inputs.raw_events(), inputs.records())


def event_lateness_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile out-of-order events to assess the allowed lateness of the live metrics.

    Lateness is how far an event's timestamp trails the maximum seen before it in its partition.
    Events are counted by partition, month and lateness.
    """
    return transport.lateness(InputTables(spark, data_dir).raw_events())


def repeat_delivery_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down daily archive volume into new posts, re-sends and duplicate rows.

    A re-send is unchanged if all twelve raw fields equal those of the post's previous event. The
    four counts sum to ``n_rows``.
    """
    return transport.duplicate_deliveries(InputTables(spark, data_dir).raw_events())


def batch_live_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the batch view with the live view by post and column.

    ``status`` is ``same``, ``different``, ``batch_only`` or ``live_only``, based on the serving
    columns of each side's latest event.
    """
    inputs = InputTables(spark, data_dir)
    return reconciliation.compare_views(inputs.posts(), inputs.live_events())


def source_posts_undelivered(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find source posts missing from both archive and topic, and flag those that can be re-sent.

    A post is ``sendable`` if any of its source rows has all twelve fields.
    """
    inputs = InputTables(spark, data_dir)
    records = inputs.topic().read()
    return reconciliation.undelivered_posts(
        inputs.source_rows(), inputs.raw_events(), records
    )


def category_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each category's source posts that reached the document store, the topic or neither.

    A post counts once per category, even if it is stored or listed repeatedly. ``n_topic_events``
    includes re-sends.
    """
    inputs = InputTables(spark, data_dir)
    datasets = inputs.source_rows(), inputs.documents(), inputs.topic().read()
    return reconciliation.category_coverage(*datasets)
