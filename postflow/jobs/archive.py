"""Archive events beyond the topic's retention period, as raw records or one document per post."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, octet_length, sha2

from postflow.functions.fields import document_key
from postflow.functions.periods import utc_date
from postflow.operators.decoding import decode, message_status
from postflow.operators.events import deduplicate_events
from postflow.operators.ranking import latest_per_key
from postflow.schema import (
    DOCUMENT_SCHEMA,
    ENVELOPE_COLUMNS,
    ENVELOPE_SCHEMA,
    RAW_EVENT_SCHEMA,
    RECORD_SCHEMA,
)
from postflow.sources.tables import ParquetTable, SummaryTable, create_empty_df
from postflow.sources.topics import Topic
from postflow.streaming.delivery import write_stream_to_parquet, write_usable_events

COMPACTED_SCHEMA = f"{RAW_EVENT_SCHEMA}, n_events bigint, first_ingested_at timestamp"


def drain_records(
    topic: Topic,
    archive_path: str,
    checkpoint_path: str,
    trigger_interval: str | None = None,
) -> None:
    """Archive all pending records byte for byte, partitioned by ``ingest_date``.

    The first run starts at the earliest offset. Records are not parsed or repartitioned: they
    arrive roughly in time order, so each task writes to only a few partitions.
    """
    records = topic.subscribe("earliest", checkpoint_path)
    dated_records = records.withColumn("ingest_date", utc_date("ingested_at"))
    write_stream_to_parquet(
        dated_records,
        archive_path,
        checkpoint_path,
        trigger_interval,
        partition_by=["ingest_date"],
    )


def read_archived_records(spark: SparkSession, archive_path: str) -> DataFrame:
    """Read the records written by :func:`drain_records`."""
    return spark.read.schema(f"{RECORD_SCHEMA}, ingest_date date").parquet(archive_path)


def record_inventory(records: DataFrame) -> DataFrame:
    """Return the size, checksum and status of each archived record."""
    return decode(records, "payload", fields=["unique_id"]).select(
        *ENVELOPE_COLUMNS,
        "ingest_date",
        octet_length("payload").alias("payload_bytes"),
        sha2("payload", 256).alias("payload_sha256"),
        "unique_id",
        message_status().alias("status"),
    )


def compact_archive(raw_events: DataFrame, target_path: str) -> DataFrame:
    """Write the latest raw event for each post to a separate table and return its contents.

    The archive is not modified. Event counts use only three narrow columns, so wide rows are
    shuffled once, after each input task has reduced them to the latest row per post.
    """
    event_counts = (
        deduplicate_events(raw_events, "unique_id", "ingested_at")
        .groupBy("unique_id")
        .agg(
            count("*").alias("n_events"),
            F.min("ingested_at").alias("first_ingested_at"),
        )
    )
    latest_events = latest_per_key(
        raw_events.drop("n_events", "first_ingested_at"), ["unique_id"]
    )
    compacted_table = ParquetTable(
        raw_events.sparkSession, target_path, COMPACTED_SCHEMA
    )
    compacted_table.replace(latest_events.join(event_counts, "unique_id"))
    return compacted_table.read()


class DocumentStore:
    """A Parquet-backed store with one JSON document per post, upserted by document key.

    ``initial`` holds the base documents, which are never copied or modified. Documents from the
    topic are written to the ``puts`` table and override the base documents on read.
    """

    def __init__(
        self, spark: SparkSession, path: str, initial: DataFrame | None = None
    ):
        self._initial = (
            create_empty_df(spark, DOCUMENT_SCHEMA) if initial is None else initial
        )
        schema = f"{DOCUMENT_SCHEMA}, {ENVELOPE_SCHEMA}"
        self.puts = SummaryTable(
            spark, path, schema, partial(latest_per_key, keys=["object_key"])
        )

    def upsert_from(
        self,
        topic: Topic,
        checkpoint_path: str,
        quarantine_path: str,
        trigger_interval: str | None = None,
    ) -> None:
        """Upsert pending usable records by document key, keeping the latest in event order."""

        def upsert_batch(events: DataFrame, batch_label: str) -> None:
            document_columns = {
                "object_key": document_key("unique_id"),
                "modified_at": col("ingested_at"),
                "body": col("payload").cast("string"),
            }
            self.puts.add(events.withColumns(document_columns), batch_label)
            self.puts.compact()

        records = topic.subscribe("earliest", checkpoint_path)
        write_usable_events(
            records,
            upsert_batch,
            quarantine_path,
            checkpoint_path,
            trigger_interval,
            ("unique_id", "payload"),
        )

    def read(self) -> DataFrame:
        """Return all documents with their ``action``: inserted, replaced or kept."""
        upserts = self.puts.read().drop(*ENVELOPE_COLUMNS)
        unchanged = self._initial.join(upserts, "object_key", "left_anti")
        initial_keys = self._initial.select(
            "object_key", lit("replaced").alias("action")
        )
        changed = upserts.join(initial_keys, "object_key", "left").fillna(
            {"action": "inserted"}
        )
        return unchanged.withColumn("action", lit("kept")).unionByName(changed)
