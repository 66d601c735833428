"""Publish events to the topic from requests or from the relational source."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, isnull, lit, size, when, xxhash64

from postflow.functions.fields import null_fields
from postflow.functions.json_values import to_ascii_json
from postflow.operators.decoding import validate_messages
from postflow.schema import EVENT_FIELDS, EVENT_SCHEMA, EVENT_TYPES
from postflow.sources.tables import ParquetTable
from postflow.sources.topics import Topic
from postflow.streaming.delivery import write_stream_batches
from postflow.workspace import cached, materialize, work_scope

REJECTED_REQUEST_SCHEMA = (
    "request_id bigint, received_at timestamp, reason string, failing_fields array<string>, "
    "body string"
)
REJECTED_ROW_SCHEMA = f"{EVENT_SCHEMA}, null_fields array<string>"


def rejected_requests_table(spark: SparkSession, quarantine_path: str) -> ParquetTable:
    """Return the quarantine table for rejected requests, which senders can fix and resend."""
    return ParquetTable(spark, quarantine_path, REJECTED_REQUEST_SCHEMA)


def rejected_rows_table(spark: SparkSession, quarantine_path: str) -> ParquetTable:
    """Return the quarantine table for incomplete source rows."""
    return ParquetTable(spark, quarantine_path, REJECTED_ROW_SCHEMA)


def quarantine_requests(requests: DataFrame, quarantine_path: str) -> DataFrame:
    """Validate requests without publishing them, then quarantine and return the rejected ones."""
    rejected_df = validate_messages(requests, "body").where(isnotnull("reason"))
    return rejected_requests_table(requests.sparkSession, quarantine_path).append(
        rejected_df
    )


def ingest_requests(
    requests: DataFrame, topic: Topic, quarantine_path: str, batch_label: str = ""
) -> None:
    """Publish valid requests as ASCII JSON and quarantine the rest with their failing fields.

    Requests with the same timestamp go to the same partition, ordered by ID, so event order matches
    arrival order. A failed publish raises; retrying with the same ``batch_label`` does not
    duplicate the quarantined requests.
    """
    is_valid = isnull("reason")
    validated_df = validate_messages(requests, "body").select(
        "request_id",
        "received_at",
        "reason",
        "failing_fields",
        when(~is_valid, col("body")).alias("body"),
        when(is_valid, to_ascii_json(EVENT_FIELDS)).alias("payload"),
    )
    with cached(validated_df):
        rejected_requests_table(requests.sparkSession, quarantine_path).append(
            validated_df.where(~is_valid), batch_label
        )
        topic.publish(to_messages(validated_df.where(is_valid)))


def to_messages(requests: DataFrame) -> DataFrame:
    """Convert requests with a ``payload`` column to the schema required for publishing."""
    return requests.select(
        "payload",
        col("received_at").alias("ingested_at"),
        xxhash64("received_at").alias("route"),
        col("request_id").alias("sequence"),
    )


def ingest_request_stream(
    requests: DataFrame,
    topic: Topic,
    quarantine_path: str,
    checkpoint_path: str,
    trigger_interval: str | None = None,
) -> None:
    """Run :func:`ingest_requests` on each micro-batch, resuming from the last checkpoint.

    Delivery is at-least-once: a batch that is retried after publishing is published again.
    """
    rejected_table = rejected_requests_table(requests.sparkSession, quarantine_path)

    def ingest_batch(batch_df: DataFrame, batch_label: str) -> None:
        ingest_requests(batch_df, topic, quarantine_path, batch_label)
        rejected_table.compact()

    write_stream_batches(requests, ingest_batch, checkpoint_path, trigger_interval)


def publish_source_rows(
    source_df: DataFrame,
    topic: Topic,
    quarantine_path: str,
    sent_at: datetime | None = None,
) -> None:
    """Publish complete rows as ASCII JSON and quarantine the rest with their null field names.

    The source is first snapshotted to the shared directory, so it is read only once and retried
    tasks see the same data.
    """
    typed_df = source_df.select(
        *(col(name).cast(data_type) for name, data_type in EVENT_TYPES.items())
    )
    is_complete = size("null_fields") == 0
    row_id = xxhash64("_metadata.file_name", "_metadata.row_index")
    with work_scope(source_df.sparkSession):
        snapshot_df = materialize(typed_df, "source-rows")
        validated_df = snapshot_df.withColumn("null_fields", null_fields(EVENT_FIELDS))
        rejected_rows_table(source_df.sparkSession, quarantine_path).append(
            validated_df.where(~is_complete)
        )
        topic.publish(
            validated_df.where(is_complete).select(
                to_ascii_json(EVENT_FIELDS).alias("payload"),
                lit(sent_at or datetime.now(UTC)).alias("ingested_at"),
                row_id.alias("route"),
                row_id.alias("sequence"),
            )
        )
