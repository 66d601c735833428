"""Base event and post views used by reports."""

from pyspark.sql import DataFrame

from postflow.operators.cleaning import clean_events
from postflow.operators.decoding import decode_usable_events
from postflow.operators.joins import has_hot_key
from postflow.operators.ranking import latest_per_key
from postflow.schema import ENVELOPE_COLUMNS, RECORD_KEY


def get_latest_posts(raw_events: DataFrame, follower_rule: str = "exact") -> DataFrame:
    """Return each post's latest event, cleaned. Unused columns are neither read nor shuffled."""
    return clean_events(latest_per_key(raw_events, ["unique_id"]), follower_rule)


def deduplicate_events(events: DataFrame, *columns: str) -> DataFrame:
    """Deduplicate archived events, returning the record key and ``columns``.

    Rows with the same record key are exact duplicates, so ``distinct`` is sufficient and also
    deduplicates map-side. Min, max and distinct-count aggregations do not need this step.
    """
    return events.select(*RECORD_KEY, *columns).distinct()


def deduplicate_and_partition_by_time(events: DataFrame) -> DataFrame:
    """Deduplicate full events and range-partition them by time, ready to be written by period.

    The range shuffle also co-locates duplicates. Heavily duplicated records (hot keys) bypass it
    and are deduplicated map-side before a separate shuffle.
    """
    is_hot_key = has_hot_key(events, RECORD_KEY)
    range_partitioned = (
        events.where(~is_hot_key).repartitionByRange(*ENVELOPE_COLUMNS).distinct()
    )
    return range_partitioned.union(events.where(is_hot_key).distinct())


def live_events(records: DataFrame, follower_rule: str = "exact") -> DataFrame:
    """Decode and clean a topic's usable records, keeping their envelope columns."""
    return clean_events(decode_usable_events(records), follower_rule)
