"""Republish undelivered requests, repaired requests or the whole archive to a topic."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    isnotnull,
    isnull,
    lit,
    sha2,
    unix_micros,
    when,
    xxhash64,
)

from postflow.functions.json_values import to_ascii_json
from postflow.jobs.ingest import to_messages, rejected_requests_table
from postflow.operators.decoding import validate_messages
from postflow.operators.mending import repair_messages
from postflow.operators.positions import number_rows
from postflow.operators.ranking import latest_per_key
from postflow.operators.stretches import Stretches, running_sum
from postflow.schema import ENVELOPE_COLUMNS, EVENT_FIELDS, RECORD_KEY, REQUEST_SCHEMA
from postflow.sources.tables import ParquetTable
from postflow.sources.topics import Topic
from postflow.streaming.request_delivery import (
    DELIVERY_TIMEOUT,
    match_requests,
    union_requests_and_records,
)
from postflow.workspace import materialize, materialize_counted, work_scope


def undelivered_requests_table(spark: SparkSession, outbox_path: str) -> ParquetTable:
    """Return the outbox table of requests that :func:`resend_undelivered` found undelivered."""
    return ParquetTable(spark, outbox_path, REQUEST_SCHEMA)


def resend_undelivered(
    requests: DataFrame,
    topic: Topic,
    outbox_path: str,
    timeout: timedelta = DELIVERY_TIMEOUT,
) -> DataFrame:
    """Republish valid requests whose post did not appear on the topic within ``timeout``.

    The requests are written to ``outbox_path`` first, and each run publishes only those whose own
    message is missing from the topic, so a rerun after a failure sends just the remainder. Returns
    each such ``request_id`` with the envelope and ``payload`` of its message as read back, and its
    current ``n_matches`` on the topic.
    """
    outbox = undelivered_requests_table(requests.sparkSession, outbox_path)
    undelivered_ids = (
        _matches(requests, topic, timeout).where("NOT delivered").select("request_id")
    )
    new_ids = undelivered_ids.join(outbox.read(), "request_id", "left_anti")
    outbox.append(requests.join(new_ids, "request_id"))
    outbox.compact()

    outbox_requests = outbox.read().join(
        requests.select("request_id"), "request_id", "left_semi"
    )
    encoded_df = validate_messages(outbox_requests, "body").withColumn(
        "payload", to_ascii_json(EVENT_FIELDS)
    )
    outgoing_df = materialize(
        encoded_df.select("request_id", "received_at", "payload"), "outgoing"
    )
    unsent_ids = (
        match_requests_to_records(outgoing_df, topic.read())
        .where(isnull("src_offset"))
        .select("request_id")
    )
    pending = materialize_counted(outgoing_df.join(unsent_ids, "request_id"), "pending")
    if pending.count:
        topic.publish(to_messages(pending.rows))
    match_counts = _matches(outbox_requests, topic, timeout).select(
        "request_id", "n_matches"
    )
    return match_requests_to_records(outgoing_df, topic.read()).join(
        match_counts, "request_id"
    )


def recover_rejected(
    spark: SparkSession, quarantine_path: str, topic: Topic
) -> DataFrame:
    """Repair quarantined requests, publish those that become valid and remove them from quarantine.

    Returns each request with its ``outcome`` (``published``, ``rejected`` or ``malformed``), its
    ``mended_fields`` and ``failing_fields``, and the published ``payload``. If a run fails after
    publishing but before updating the quarantine table, a rerun publishes those requests again.
    """
    rejected_table = rejected_requests_table(spark, quarantine_path)
    rejected_df = rejected_table.read()
    repaired_df = repair_messages(
        rejected_df.select("request_id", "received_at", "body"), "body", "payload"
    )
    reason = col("reason")
    outcome = when(reason.isNull(), "published").when(reason == "malformed", reason)
    validated_df = validate_messages(repaired_df, "payload").select(
        "request_id",
        "received_at",
        outcome.otherwise("rejected").alias("outcome"),
        "mended_fields",
        "failing_fields",
        when(reason.isNull(), col("payload")).alias("payload"),
    )
    report = materialize_counted(validated_df, "recovery", n_published=count("payload"))
    if report.measures["n_published"]:
        valid_df = report.rows.where(isnotnull("payload"))
        topic.publish(to_messages(valid_df))
        rejected_table.replace(rejected_df.join(valid_df, "request_id", "left_anti"))
    return report.rows


def replay_keyed(raw_events: DataFrame, topic: Topic) -> None:
    """Replay deduplicated archived events to an empty topic, keyed by post ID.

    Original timestamps are preserved. All events for a post go to one partition, in event order.
    """
    if not topic.read().isEmpty():
        raise ValueError(
            "a replay needs an empty topic, or the events of a post would not be in order"
        )
    deduplicated_df = latest_per_key(raw_events, RECORD_KEY, ["ingested_at"])
    encoded_df = deduplicated_df.select(
        *ENVELOPE_COLUMNS, "unique_id", to_ascii_json(EVENT_FIELDS).alias("payload")
    )
    with work_scope(raw_events.sparkSession):
        topic.publish(
            number_rows(encoded_df, ENVELOPE_COLUMNS).rows.select(
                "payload",
                "ingested_at",
                col("unique_id").alias("msg_key"),
                xxhash64("unique_id").alias("route"),
                col("position").alias("sequence"),
            )
        )


def match_requests_to_records(requests: DataFrame, records: DataFrame) -> DataFrame:
    """Return each ``request_id`` with its record's envelope and ``payload``, or nulls if unmatched.

    Messages carry no request ID, so requests and records are joined on timestamp and payload.
    Duplicates are paired one-to-one in request ID and offset order.
    """

    def add_join_keys(
        df: DataFrame, timestamp_column: str, *order_by: str
    ) -> DataFrame:
        content_key = concat_ws(
            ":", unix_micros(timestamp_column), sha2("payload", 256)
        )
        keyed_df = df.withColumn("content", content_key)
        ranges = Stretches.find(
            keyed_df, "content", [col(column) for column in order_by]
        )
        return ranges.with_running(keyed_df, number=running_sum(lit(1)))

    keyed_requests = add_join_keys(requests, "received_at", "request_id").select(
        "request_id", "content", "number"
    )
    keyed_records = add_join_keys(records, "ingested_at", *RECORD_KEY)
    return keyed_requests.join(keyed_records, ["content", "number"], "left").select(
        "request_id", *ENVELOPE_COLUMNS, "payload"
    )


def _matches(requests: DataFrame, topic: Topic, timeout: timedelta) -> DataFrame:
    combined_df = materialize(
        union_requests_and_records(requests, topic.read()).drop("body"), "sightings"
    )
    return match_requests(combined_df, timeout)
