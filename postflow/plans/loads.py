"""Plans for ingestion, archiving and serving table loads. Each returns the data it wrote."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from postflow.analytics import history
from postflow.jobs import archive, ingest, republish
from postflow.jobs.backfill import CleanedHistory
from postflow.jobs.both_paths import LambdaPipeline
from postflow.jobs.daily import (
    EventArchive,
    drain_and_refresh,
    drain_and_refresh_documents,
)
from postflow.jobs.serving import IncrementalServingTable, load_documents
from postflow.jobs.warehouse import Warehouse
from postflow.operators.decoding import decode
from postflow.operators.offsets import get_end_offsets
from postflow.operators.stretches import Stretches, running_sum
from postflow.plans.database import generate_table_name, get_work_database
from postflow.plans.inputs import InputTables
from postflow.schema import (
    ENVELOPE_COLUMNS,
    ENVELOPE_SCHEMA,
    EVENT_FIELDS,
    EVENT_SCHEMA,
    SERVING_SCHEMA,
)
from postflow.sources.relational import RelationalRecordTable
from postflow.sources.tables import ParquetTable
from postflow.sources.topics import ParquetTopic
from postflow.streaming.live_load import LIVE_SCHEMA, capture_decoded, load_live_table
from postflow.workspace import new_work_path


def ingest_validate_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the requests, publish the accepted ones, and read them back from the topic.

    Returns the twelve raw fields of each message. Consumers can rely on every message being
    complete and ASCII-encoded, regardless of how the request was formatted.
    """
    work_dir = new_work_path(spark, "ingest")
    topic = ParquetTopic(spark, f"{work_dir}/topic")
    ingest.ingest_requests(
        InputTables(spark, data_dir).requests(), topic, f"{work_dir}/rejected"
    )
    return decode(topic.read(), "payload").select(*EVENT_FIELDS)


def ingest_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine each invalid request with its rejection reason and invalid fields.

    Returns one row per rejected request, including the original body so that the producer can
    correct it. No invalid fields are listed for a malformed body.
    """
    requests = InputTables(spark, data_dir).requests()
    return ingest.quarantine_requests(requests, new_work_path(spark, "rejected"))


def rejected_request_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid requests, then repair and publish the recoverable ones.

    Each row has the request's ``outcome``, its repaired and still invalid fields, and the message
    fields read back from the topic, which are null unless the request was published.
    """
    work_dir = new_work_path(spark, "recovery")
    topic = ParquetTopic(spark, f"{work_dir}/topic")
    ingest.quarantine_requests(
        InputTables(spark, data_dir).requests(), f"{work_dir}/rejected"
    )
    report = republish.recover_rejected(spark, f"{work_dir}/rejected", topic)
    records = republish.match_requests_to_records(
        report.where("outcome = 'published'"), topic.read()
    )
    decoded = decode(records, "payload").select("request_id", *EVENT_FIELDS)
    return report.drop("received_at", "payload").join(decoded, "request_id", "left")


def ingest_to_both_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest requests through the topic into the live and batch tables, and compare the two.

    Returns each table's row count and maximum follower count per category. The live table keeps
    every re-send, while the batch table keeps only the latest request per post.
    """
    pipeline = LambdaPipeline(spark, new_work_path(spark, "both-paths"))
    pipeline.ingest(InputTables(spark, data_dir).requests())
    pipeline.run_live_path()
    pipeline.run_batch_path()
    return pipeline.compare_by_category()


def log_archive_drain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drain the topic into a raw archive, and list each stored record with its checksum.

    Corrupt and empty records are archived too, so they can be reprocessed after a decoder fix.
    ``status`` indicates whether a record is valid, missing an ID or malformed.
    """
    topic = InputTables(spark, data_dir).topic()
    work_dir = new_work_path(spark, "raw-archive")
    archive.drain_records(topic, f"{work_dir}/records", f"{work_dir}/progress")
    return archive.record_inventory(
        archive.read_archived_records(spark, f"{work_dir}/records")
    )


def archive_document_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the topic's events into the document store, and return every document decoded.

    ``action`` indicates whether a document was inserted, replaced or left unchanged. The fields of
    a malformed document are null.
    """
    inputs = InputTables(spark, data_dir)
    work_dir = new_work_path(spark, "documents")
    store = archive.DocumentStore(spark, f"{work_dir}/store", inputs.documents())
    store.upsert_from(inputs.topic(), f"{work_dir}/progress", f"{work_dir}/unusable")
    return decode(store.read(), "body").select("object_key", "action", *EVENT_FIELDS)


def archive_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a compacted copy of the archive with only the latest raw event per post.

    Post-level reports return the same results from this smaller table. ``n_events`` and
    ``first_ingested_at`` preserve each post's event count and first ingestion time.
    """
    raw_events = InputTables(spark, data_dir).raw_events()
    return archive.compact_archive(raw_events, new_work_path(spark, "compacted"))


def archive_keyed_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the archive onto a new topic keyed by post, and read its messages back.

    The topic's partition count matches the number of source partitions in the archive.
    ``position`` is the 1-based index of each message within its post, in consumption order.
    """
    raw_events = InputTables(spark, data_dir).raw_events()
    num_partitions = max(len(get_end_offsets(raw_events)), 1)
    topic = ParquetTopic(
        spark, new_work_path(spark, "keyed-topic"), partitions=num_partitions
    )
    republish.replay_keyed(raw_events, topic)
    records = topic.read().withColumn("msg_key", col("msg_key").cast("string"))
    post_ranges = Stretches.find(records, "msg_key", [col("src_offset")])
    numbered = post_ranges.with_running(records, position=running_sum(lit(1)))
    return decode(numbered, "payload").select(
        "msg_key", "position", *ENVELOPE_COLUMNS, *EVENT_FIELDS
    )


def document_table_load(
    spark: SparkSession, data_dir: str, follower_rule: str = "exact"
) -> DataFrame:
    """Run a full batch load, overwriting the serving table with the cleaned documents.

    Each valid document produces one row, with no deduplication by post. Invalid documents are
    quarantined.
    """
    documents = InputTables(spark, data_dir).documents()
    work_dir = new_work_path(spark, "batch-load")
    serving = ParquetTable(spark, f"{work_dir}/serving", SERVING_SCHEMA)
    load_documents(documents, serving, f"{work_dir}/unusable", follower_rule)
    return serving.read()


def legacy_clean_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the serving table from the documents using legacy follower count parsing.

    Use this for tables that must stay comparable with older loads. Counts without a unit suffix
    become null, and the suffix is ignored on decimal counts.
    """
    return document_table_load(spark, data_dir, follower_rule="legacy")


def stream_clean_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream decoded, cleaned topic records into a relational live table.

    Each valid record produces a serving row with its partition and offset, which are used to detect
    retried batches. Invalid records are quarantined.
    """
    work_dir = new_work_path(spark, "live-load")
    database = get_work_database(spark)
    if database:
        table = RelationalRecordTable(
            spark, database, generate_table_name("live_posts"), LIVE_SCHEMA
        )
        table.create()
    else:
        table = ParquetTable(spark, f"{work_dir}/table", LIVE_SCHEMA)
    topic = InputTables(spark, data_dir).topic()
    load_live_table(
        topic, "earliest", table, f"{work_dir}/progress", f"{work_dir}/unusable"
    )
    return table.read()


def stream_start_at_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Subscribe from the archive's end offsets, and decode only the new records.

    Each record produces a row with its envelope and raw fields, which are null if they cannot be
    parsed. Partitions missing from the archive are read from the earliest offset.
    """
    inputs = InputTables(spark, data_dir)
    work_dir = new_work_path(spark, "new-records")
    starting_offsets = get_end_offsets(inputs.raw_events())
    capture_decoded(
        inputs.topic(), starting_offsets, f"{work_dir}/records", f"{work_dir}/progress"
    )
    return spark.read.schema(f"{ENVELOPE_SCHEMA}, {EVENT_SCHEMA}").parquet(
        f"{work_dir}/records"
    )


def daily_drain_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the topic's pending events to the archive, then rebuild the serving table from it.

    Returns the serving table, with one row per post. Records that are already archived are
    skipped, so the job is idempotent.
    """
    inputs = InputTables(spark, data_dir)
    work_dir = new_work_path(spark, "daily")
    event_archive = EventArchive(spark, f"{work_dir}/archive", inputs.raw_events())
    serving = ParquetTable(spark, f"{work_dir}/serving", SERVING_SCHEMA)
    drain_and_refresh(
        inputs.topic(),
        event_archive,
        serving,
        f"{work_dir}/progress",
        f"{work_dir}/unusable",
    )
    return serving.read()


def daily_document_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drain the topic into the document store, then rebuild the serving table from that store.

    Returns the serving table, with one row per valid document. Each post's latest record is
    upserted by document key, so the job is idempotent.
    """
    inputs = InputTables(spark, data_dir)
    work_dir = new_work_path(spark, "daily-documents")
    store = archive.DocumentStore(spark, f"{work_dir}/store", inputs.documents())
    serving = ParquetTable(spark, f"{work_dir}/serving", SERVING_SCHEMA)
    job_dirs = f"{work_dir}/progress", f"{work_dir}/unusable"
    drain_and_refresh_documents(inputs.topic(), store, serving, *job_dirs)
    return serving.read()


def warehouse_incremental_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the archive (load 1) and then the topic (load 2) into fact and dimension tables.

    Returns one row per fact, joined to the profile, category and tag dimensions and their keys.
    """
    inputs = InputTables(spark, data_dir)
    warehouse = Warehouse(spark, new_work_path(spark, "warehouse"))
    warehouse.load(inputs.events(), load_id=1)
    warehouse.load(inputs.live_events(), load_id=2)
    warehouse.create_views()
    return warehouse.events()


def serving_incremental_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the serving table from the archive, then merge the topic's events into it.

    A post's row is only replaced by a newer event. ``action`` indicates whether the row was
    inserted, updated or left unchanged.
    """
    inputs = InputTables(spark, data_dir)
    serving = IncrementalServingTable(spark, new_work_path(spark, "serving"))
    serving.rebuild(inputs.raw_events())
    serving.merge(inputs.live_events())
    return serving.read()


def cleaned_history_backfill(
    spark: SparkSession,
    data_dir: str,
    first: date = date(2024, 3, 1),
    last: date = date(2024, 5, 1),
) -> DataFrame:
    """Write the cleaned history by month (run 1), then backfill a range of months (run 2).

    Returns one row per archived event, with its ``ingest_month`` and the ``run_id`` that wrote it.
    Use a backfill like this to roll out changes to the cleaning rules.
    """
    raw_events = InputTables(spark, data_dir).raw_events()
    cleaned_history = CleanedHistory(spark, new_work_path(spark, "history"))
    cleaned_history.load(raw_events, run_id=1)
    cleaned_history.backfill(raw_events, first, last, run_id=2)
    return cleaned_history.read()


def post_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each post's version history with validity intervals (SCD Type 2).

    A change to the title, description, category or tags creates a new version; other re-sends
    increment ``n_events``. ``valid_to`` is null for the current version.
    """
    table = ParquetTable(
        spark, new_work_path(spark, "versions"), history.VERSION_SCHEMA
    )
    table.replace(history.version_history(InputTables(spark, data_dir).events()))
    return table.read()
