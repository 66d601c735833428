"""Checkpointed stream writers that can stop at any point and resume without data loss.

Without a ``trigger_interval``, a query processes the available data and stops. With one, such as
``"30 seconds"``, it runs until it is stopped. Either way, it checkpoints under ``progress_dir``.
Stateful queries take their state store configuration through ``settings``; see
:mod:`postflow.streaming.state`.
"""

import logging
import time
import uuid
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when
from pyspark.sql.streaming import DataStreamWriter

from postflow import filesystem
from postflow.operators.decoding import decode, is_usable, message_status
from postflow.schema import ENVELOPE_COLUMNS, ENVELOPE_SCHEMA, EVENT_FIELDS
from postflow.session import temporary_settings
from postflow.sources.tables import ParquetTable
from postflow.workspace import cached

UNUSABLE_RECORD_SCHEMA = f"{ENVELOPE_SCHEMA}, status string, payload binary"

# Takes a micro-batch and its label, which is unique per batch and stable across retries.
BatchWriter = Callable[[DataFrame, str], object]

_log = logging.getLogger(__name__)


def write_stream_batches(
    stream_df: DataFrame,
    batch_writer: BatchWriter,
    progress_dir: str,
    trigger_interval: str | None = None,
    output_mode: str = "append",
    settings: Mapping[str, str] | None = None,
) -> None:
    """Pass each micro-batch to ``batch_writer`` with at-least-once semantics."""
    # Batch IDs restart with a new checkpoint, so they cannot identify a retry on their own.
    name_path = f"{progress_dir}/stream-name.json"
    stream_name = filesystem.read_or_create_json(
        stream_df.sparkSession, name_path, lambda: uuid.uuid4().hex[:12]
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        start_time = time.monotonic()
        batch_writer(batch_df, f"{stream_name}_{batch_id}")
        _log.info(
            "%s: batch %d took %.1f seconds",
            progress_dir,
            batch_id,
            time.monotonic() - start_time,
        )

    writer = stream_df.writeStream.outputMode(output_mode).foreachBatch(write_batch)
    _run_query(writer, stream_df.sparkSession, progress_dir, trigger_interval, settings)


def write_stream_to_parquet(
    stream_df: DataFrame,
    path: str,
    progress_dir: str,
    trigger_interval: str | None = None,
    partition_by: Sequence[str] = (),
    settings: Mapping[str, str] | None = None,
) -> None:
    """Append a stream to a Parquet folder. Spark readers see each row exactly once."""
    writer = stream_df.writeStream.format("parquet").option("path", path)
    _run_query(
        writer.partitionBy(*partition_by),
        stream_df.sparkSession,
        progress_dir,
        trigger_interval,
        settings,
    )


def write_usable_events(
    records_df: DataFrame,
    batch_writer: BatchWriter,
    quarantine_path: str,
    progress_dir: str,
    trigger_interval: str | None = None,
    columns: Sequence[str] = EVENT_FIELDS,
) -> None:
    """Decode a stream and pass ``columns`` and the envelope of usable records to ``batch_writer``.

    Unusable records are written with their payload to the table at ``quarantine_path``. Each record
    is parsed once.
    """
    quarantine_table = get_quarantine_table(records_df.sparkSession, quarantine_path)
    decoded_df = decode(records_df, "payload").withColumn("status", message_status())
    if "payload" not in columns:
        decoded_df = decoded_df.withColumn(
            "payload", when(~is_usable(), col("payload"))
        )
    has_usable_status = col("status") == "usable"

    def route_batch(batch_df: DataFrame, label: str) -> None:
        with cached(batch_df):
            quarantine_table.append(batch_df.where(~has_usable_status), label)
            batch_writer(
                batch_df.where(has_usable_status).select(*columns, *ENVELOPE_COLUMNS),
                label,
            )
        quarantine_table.compact()

    required_columns = dict.fromkeys((*columns, *quarantine_table.columns))
    write_stream_batches(
        decoded_df.select(*required_columns),
        route_batch,
        progress_dir,
        trigger_interval,
    )


def get_quarantine_table(spark: SparkSession, quarantine_path: str) -> ParquetTable:
    """Return the table in which :func:`write_usable_events` quarantines unusable records."""
    return ParquetTable(spark, quarantine_path, UNUSABLE_RECORD_SCHEMA)


def _run_query(
    writer: DataStreamWriter,
    spark: SparkSession,
    progress_dir: str,
    trigger_interval: str | None,
    settings: Mapping[str, str] | None,
) -> None:
    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    # A streaming query copies the session's settings when it starts.
    with temporary_settings(spark, settings or {}):
        query = writer.trigger(**trigger).start(
            checkpointLocation=f"{progress_dir}/checkpoint"
        )
    _log.info("%s: stream %s has started", progress_dir, query.id)
    try:
        query.awaitTermination()
    finally:
        query.stop()
