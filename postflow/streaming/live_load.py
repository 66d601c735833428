"""Streaming ingestion from the topic into the live table."""

from pyspark.sql import DataFrame

from postflow.operators.cleaning import clean_events, select_serving_columns
from postflow.operators.decoding import decode
from postflow.schema import (
    ENVELOPE_COLUMNS,
    EVENT_FIELDS,
    RECORD_KEY,
    RECORD_KEY_SCHEMA,
    SERVING_SCHEMA,
)
from postflow.sources.tables import Table
from postflow.sources.topics import StartingOffsets, Topic
from postflow.streaming.delivery import write_stream_to_parquet, write_usable_events

LIVE_SCHEMA = f"{SERVING_SCHEMA}, {RECORD_KEY_SCHEMA}"


def load_live_table(
    topic: Topic,
    starting_offsets: StartingOffsets,
    target: Table,
    progress_dir: str,
    quarantine_path: str,
    follower_rule: str = "exact",
    trigger_interval: str | None = None,
) -> None:
    """Decode and clean records as they arrive, and append them to a table with ``LIVE_SCHEMA``.

    Every usable record produces a row, including resent duplicates, and is cleaned exactly as in
    the batch load.
    """

    def append_batch(events_df: DataFrame, label: str) -> None:
        target.append(
            select_serving_columns(clean_events(events_df, follower_rule), *RECORD_KEY),
            label,
        )
        target.compact()

    write_usable_events(
        topic.subscribe(starting_offsets, progress_dir),
        append_batch,
        quarantine_path,
        progress_dir,
        trigger_interval,
    )


def capture_decoded(
    topic: Topic,
    starting_offsets: StartingOffsets,
    path: str,
    progress_dir: str,
    trigger_interval: str | None = None,
) -> None:
    """Write the envelope and raw fields of all records from ``starting_offsets``, usable or not."""
    decoded_df = decode(topic.subscribe(starting_offsets, progress_dir), "payload")
    write_stream_to_parquet(
        decoded_df.select(*ENVELOPE_COLUMNS, *EVENT_FIELDS),
        path,
        progress_dir,
        trigger_interval,
    )
