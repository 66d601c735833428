"""Delivery metrics for the topic and archive: throughput, lag, gaps, late and duplicate events."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    bit_or,
    call_function,
    col,
    count,
    count_if,
    explode,
    expr,
    isnull,
    lit,
    max_by,
    min_by,
    octet_length,
    unix_micros,
    when,
    zeroifnull,
)

from postflow.functions.fields import fingerprint
from postflow.functions.literals import typed_literal
from postflow.functions.periods import hour_start, period_start, utc_date
from postflow.operators.events import deduplicate_events
from postflow.operators.offsets import lookup_partition_offset, get_offset_ranges
from postflow.operators.stretches import Stretches, event_order, running_max
from postflow.schema import ENVELOPE_COLUMNS, EVENT_FIELDS, RECORD_KEY
from postflow.workspace import materialize

LATENESS_BANDS = {
    "n_late": timedelta(0),
    "n_over_10_minutes": timedelta(minutes=10),
    "n_over_1_hour": timedelta(hours=1),
    "n_over_1_day": timedelta(days=1),
}

LATENCY_BANDS = {
    "n_within_1_second": timedelta(seconds=1),
    "n_within_1_minute": timedelta(minutes=1),
}

# Boundary types, in the order they are processed when they share an offset.
_RUN_START, _RUN_END, _WORD_END = range(3)


def throughput(records: DataFrame) -> DataFrame:
    """Count records and bytes per hour and partition, with each partition's hourly record share."""
    payload_size = octet_length("payload")
    n_records = col("n_records")
    hourly_total = F.sum(n_records).over(Window.partitionBy("window_start"))
    return (
        records.groupBy(
            hour_start("ingested_at").alias("window_start"), "src_partition"
        )
        .agg(
            count("*").alias("n_records"),
            zeroifnull(F.sum(payload_size)).alias("n_bytes"),
            F.max(payload_size).alias("max_bytes"),
        )
        .withColumn("record_share", n_records / hourly_total)
    )


def publish_latency(outcomes: DataFrame) -> DataFrame:
    """Summarise hourly latency from ``received_at`` to ``published_at`` for accepted requests."""
    latency_seconds = (
        unix_micros("published_at") - unix_micros("received_at")
    ) / 1_000_000
    band_counts = (
        count_if(latency_seconds <= threshold.total_seconds()).alias(name)
        for name, threshold in LATENCY_BANDS.items()
    )
    return outcomes.groupBy(hour_start("received_at").alias("window_start")).agg(
        count("*").alias("n_accepted"),
        count("published_at").alias("n_published"),
        *band_counts,
        avg(latency_seconds).alias("mean_seconds"),
        F.max(latency_seconds).alias("max_seconds"),
    )


def archive_lag(raw_events: DataFrame, records: DataFrame) -> DataFrame:
    """Compute the archive's lag behind the topic per partition, to size the next archive run."""
    max_offsets = {
        partition: last
        for partition, (_, last) in get_offset_ranges(raw_events).items()
    }
    archived_offset = lookup_partition_offset(max_offsets)
    offset = col("src_offset")
    pending = offset.isNotNull() & (
        archived_offset.isNull() | (offset > archived_offset)
    )
    # Add a null-offset placeholder row per archived partition, in case the topic has no rows for it.
    partitions = explode(typed_literal(list(max_offsets), "array<int>"))
    placeholders = records.sparkSession.range(1).select(
        partitions.alias("src_partition")
    )
    return (
        records.unionByName(placeholders, allowMissingColumns=True)
        .groupBy("src_partition")
        .agg(
            archived_offset.alias("archived_offset"),
            F.max(offset).alias("topic_offset"),
            count_if(pending).alias("n_pending"),
            zeroifnull(F.sum(when(pending, octet_length("payload")))).alias(
                "pending_bytes"
            ),
            F.min(when(pending, col("ingested_at"))).alias("oldest_pending_at"),
        )
    )


def offset_gaps(raw_events: DataFrame, records: DataFrame) -> DataFrame:
    """Find offset ranges missing from the archive and count the records recoverable from the topic.

    Within each partition, the end offset of the last archived run is forward-filled over the sorted
    boundaries. Grouping by that offset gives one row per gap and avoids a range join.
    """
    offset, kind = col("src_offset"), col("kind")
    boundaries = materialize(
        _offset_run_boundaries(raw_events, records), "offset-marks"
    )
    with_previous_end = Stretches.find(
        boundaries, "src_partition", [offset, kind]
    ).with_running(boundaries, before=running_max(when(kind == _RUN_END, offset)))
    gaps = materialize(
        with_previous_end.groupBy("src_partition", "before")
        .agg(
            F.min(when(kind == _RUN_START, offset)).alias("after"),
            F.sum("n_retained").alias("n_recoverable"),
        )
        .where("after - 1 > before"),
        "offset-gaps",
    )
    gap_endpoints = gaps.withColumn("src_offset", explode(array("before", "after")))
    archived = raw_events.groupBy(*RECORD_KEY).agg(
        F.min("ingested_at").alias("ingested_at")
    )
    # With few gaps, Spark pushes this semi-join below the aggregation, avoiding a full shuffle.
    endpoint_times = archived.join(gap_endpoints, list(RECORD_KEY), "left_semi")
    gaps_with_times = (
        gap_endpoints.join(endpoint_times, list(RECORD_KEY))
        .groupBy(*gaps.columns)
        .agg(
            min_by("ingested_at", offset).alias("before_at"),
            max_by("ingested_at", offset).alias("after_at"),
        )
    )
    return gaps_with_times.selectExpr(
        "src_partition",
        "before + 1 AS first_missing",
        "after - 1 AS last_missing",
        "after - before - 1 AS n_missing",
        "before_at",
        "after_at",
        "n_recoverable",
    )


def _offset_run_boundaries(raw_events: DataFrame, records: DataFrame) -> DataFrame:
    """Return the start and end boundaries of each run of consecutive archived offsets.

    Offsets are packed into 64-bit bitmap words before the shuffle, which also deduplicates them.
    A run that crosses a word boundary is split into two adjacent runs.

    Summing ``n_retained`` from a run end to the next run start gives the number of topic records
    between them. A word end adds all unarchived records in the word, a run start adds those before
    it in its word, and a run end subtracts those up to its offset.
    """
    word = "shiftright(src_offset, 6) AS word"
    bit_mask = "shiftleft(1L, int(src_offset & 63))"
    boundary_masks = f"""stack(3,
        {_RUN_START}, archived & ~shiftleft(archived, 1),
        {_RUN_END}, archived & ~shiftrightunsigned(archived, 1),
        {_WORD_END}, if(retained = 0, 0L, shiftleft(1L, 63))
    ) AS (kind, bits)"""
    n_retained = (
        f"bit_count(shiftleft(retained, 63 - bit)) * if(kind = {_RUN_END}, -1, 1)"
    )
    return (
        raw_events.selectExpr(
            "src_partition", word, f"{bit_mask} AS archived", "0L AS retained"
        )
        .union(records.selectExpr("src_partition", word, "0L", bit_mask))
        .groupBy("src_partition", "word")
        .agg(
            bit_or("archived").alias("archived"),
            expr("bit_or(retained) & ~bit_or(archived)").alias("retained"),
        )
        .selectExpr("src_partition", "word", "retained", boundary_masks)
        .where("bits != 0")
        .selectExpr("*", "explode(sequence(0, 63)) AS bit")
        .where("getbit(bits, bit) = 1")
        .selectExpr(
            "src_partition",
            "word * 64 + bit AS src_offset",
            "kind",
            f"{n_retained} AS n_retained",
        )
    )


def lateness(raw_events: DataFrame) -> DataFrame:
    """Summarise event lateness against the running maximum timestamp, per partition and month."""
    ingested_micros = unix_micros("ingested_at")
    by_offset = Stretches.find(raw_events, "src_partition", [col("src_offset")])
    events = deduplicate_events(raw_events, "ingested_at")
    with_max = by_offset.with_running(
        events, carry_from=raw_events, newest=running_max(ingested_micros)
    )
    late_micros = col("newest") - ingested_micros
    band_counts = (
        count_if(late_micros > threshold // timedelta(microseconds=1)).alias(name)
        for name, threshold in LATENESS_BANDS.items()
    )
    month = period_start("ingested_at", "month").alias("month_start")
    return with_max.groupBy("src_partition", month).agg(
        count("*").alias("n_events"),
        *band_counts,
        call_function("div", F.max(late_micros), lit(1_000_000)).alias(
            "max_late_seconds"
        ),
    )


def duplicate_deliveries(raw_events: DataFrame) -> DataFrame:
    """Count new posts, unchanged and changed redeliveries, and duplicate stored rows per day."""
    content_hash = col("content")

    def with_previous_content(df: DataFrame, stretches: Stretches) -> DataFrame:
        events = df.groupBy("unique_id", *ENVELOPE_COLUMNS, content_hash).count()
        return stretches.with_previous(events, previous=content_hash)

    hashed_events = raw_events.withColumn("content", fingerprint(EVENT_FIELDS))
    by_post = Stretches.find(raw_events, "unique_id", event_order())
    with_previous = by_post.apart(hashed_events, with_previous_content)
    return with_previous.groupBy(utc_date("ingested_at").alias("ingest_date")).agg(
        F.sum("count").alias("n_rows"),
        F.sum(col("count") - 1).alias("n_stored_again"),
        count_if(isnull("previous")).alias("n_first"),
        count_if(content_hash == col("previous")).alias("n_unchanged"),
        count_if(content_hash != col("previous")).alias("n_changed"),
    )
