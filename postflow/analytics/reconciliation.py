"""Reconciliation reports across the source, document store, archive and topic."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    isnotnull,
    isnull,
    lit,
    size,
    some,
    struct,
    when,
    zeroifnull,
)

from postflow.functions.fields import any_null, fingerprint, matching_condition_names
from postflow.functions.periods import period_start
from postflow.operators.decoding import decode, is_usable
from postflow.operators.joins import salted_join
from postflow.operators.ranking import latest_per_key
from postflow.schema import ENVELOPE_COLUMNS, EVENT_FIELDS, SERVING_COLUMNS
from postflow.workspace import materialize_counted


def merged_popularity(events: DataFrame, live_events: DataFrame) -> DataFrame:
    """Count posts per year and category, for the archive alone and merged with live events."""
    is_archived = col("archived")
    all_events = events.select(
        "unique_id", *ENVELOPE_COLUMNS, "category", lit(True).alias("archived")
    ).union(live_events.select("unique_id", *ENVELOPE_COLUMNS, "category", lit(False)))
    # If a record is in both inputs, the archived row takes precedence.
    event = struct(*ENVELOPE_COLUMNS, is_archived, "category")
    latest = all_events.groupBy("unique_id").agg(
        F.max(when(is_archived, event)).alias("batch"), F.max(event).alias("merged")
    )
    return (
        latest.unpivot([], ["batch", "merged"], "view", "event")
        .where(isnotnull("event"))
        .groupBy(
            period_start("event.ingested_at", "year").alias("period_start"),
            "event.category",
        )
        .agg(
            count_if(col("view") == "batch").alias("n_batch_posts"),
            count_if(col("view") == "merged").alias("n_posts"),
        )
    )


def compare_views(posts: DataFrame, live_events: DataFrame) -> DataFrame:
    """Compare the batch and live views, returning each post's status and differing columns."""
    batch = posts.alias("batch")
    live = latest_per_key(live_events, ["unique_id"]).alias("live")
    compare_cols = sorted(set(SERVING_COLUMNS) - {"unique_id"})
    differing_cols = matching_condition_names(
        {c: f"batch.{c} IS DISTINCT FROM live.{c}" for c in compare_cols}
    )
    in_both_views = isnotnull("batch.ingested_at") & isnotnull("live.ingested_at")
    status = (
        when(isnull("live_ingested_at"), "batch_only")
        .when(isnull("batch_ingested_at"), "live_only")
        .when(size("differing_columns") > 0, "different")
        .otherwise("same")
    )
    joined = batch.join(live, "unique_id", "full").select(
        "unique_id",
        when(in_both_views, differing_cols)
        .otherwise(array())
        .alias("differing_columns"),
        col("batch.ingested_at").alias("batch_ingested_at"),
        col("live.ingested_at").alias("live_ingested_at"),
    )
    return joined.select("unique_id", status.alias("status"), *joined.columns[1:])


def stale_documents(documents: DataFrame, raw_events: DataFrame) -> DataFrame:
    """Find valid documents that are not archived or differ from their post's latest archived event.

    For these posts, loading from the document store and from the archive gives different rows.
    Fingerprints are shuffled instead of the full content.
    """
    content_hash = fingerprint(EVENT_FIELDS)
    valid_docs = decode(documents, "body").where(is_usable())
    doc_hashes = materialize_counted(
        valid_docs.select(
            "object_key", "unique_id", "modified_at", content_hash.alias("stored")
        ),
        "document-contents",
    )
    events = raw_events.select(
        "unique_id", *ENVELOPE_COLUMNS, content_hash.alias("archived")
    )
    latest = latest_per_key(events, ["unique_id"]).withColumnRenamed(
        "ingested_at", "archived_at"
    )
    problem = (
        when(isnull("archived"), "not_archived").otherwise("differs").alias("problem")
    )
    return (
        salted_join(
            doc_hashes.rows,
            latest,
            ["unique_id"],
            ["object_key"],
            "left",
            doc_hashes.count,
        )
        .where("stored IS DISTINCT FROM archived")
        .select("object_key", problem, "unique_id", "modified_at", "archived_at")
    )


def category_coverage(
    source_rows: DataFrame, documents: DataFrame, records: DataFrame
) -> DataFrame:
    """Count the posts in each source category that reached the document store and the topic.

    The three inputs may come from any reader. Each is reduced to one row per post before the
    joins, so frequently redelivered posts cause no skew or fan-out.
    """
    posts = (
        source_rows.where(isnotnull("unique_id"))
        .select("category", "unique_id")
        .distinct()
    )
    in_store = isnotnull("n_documents")
    on_topic = isnotnull("n_records")
    return (
        posts.join(
            _count_messages_per_post(documents, "body", "n_documents"),
            "unique_id",
            "left",
        )
        .join(
            _count_messages_per_post(records, "payload", "n_records"),
            "unique_id",
            "left",
        )
        .groupBy("category")
        .agg(
            count("*").alias("n_source_posts"),
            count_if(in_store).alias("n_in_store"),
            count_if(on_topic).alias("n_on_topic"),
            count_if(in_store & on_topic).alias("n_in_both"),
            count_if(~in_store & ~on_topic).alias("n_in_neither"),
            zeroifnull(F.sum("n_records")).alias("n_topic_events"),
        )
    )


def undelivered_posts(
    source_rows: DataFrame, raw_events: DataFrame, records: DataFrame
) -> DataFrame:
    """Find source posts missing from both the archive and the topic, flagging sendable ones."""
    return (
        source_rows.where(isnotnull("unique_id"))
        .groupBy("unique_id")
        .agg(
            count("*").alias("n_source_rows"),
            F.min("index").alias("first_index"),
            some(~any_null(EVENT_FIELDS)).alias("sendable"),
        )
        .join(raw_events.select("unique_id").distinct(), "unique_id", "left_anti")
        .join(
            _count_messages_per_post(records, "payload", "n_records"),
            "unique_id",
            "left_anti",
        )
    )


def _count_messages_per_post(
    messages: DataFrame, payload_col: str, count_col: str
) -> DataFrame:
    valid_messages = decode(messages, payload_col, fields=["unique_id"]).where(
        is_usable()
    )
    return valid_messages.groupBy("unique_id").agg(count("*").alias(count_col))
