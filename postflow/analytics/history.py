"""Per-post history from the archive: versions, point-in-time snapshots and last non-null values."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    count_if,
    explode,
    first,
    isnotnull,
    lit,
    max_by,
    pmod,
    posexplode,
    sort_array,
    struct,
    when,
    xxhash64,
)

from postflow.functions.fields import fingerprint
from postflow.operators.cleaning import PLACEHOLDERS, select_serving_columns
from postflow.operators.events import get_latest_posts, deduplicate_events
from postflow.operators.ranking import latest_per_key
from postflow.operators.stretches import Stretches, event_order, running_sum
from postflow.schema import ENVELOPE_COLUMNS, SERVING_COLUMNS

VERSIONED_FIELDS = ("title", "description", "category", "tag_list")
VERSION_SCHEMA = (
    "unique_id string, version int, title string, description string, category string, "
    "tag_list string, valid_from timestamp, valid_to timestamp, n_events bigint"
)

MAX_PREVIEW_ROWS = 10_000


def preview(raw_events: DataFrame, n_rows: int = 500) -> DataFrame:
    """Return serving rows for the ``n_rows`` posts with the smallest ids, numbered from 1."""
    if not 0 < n_rows <= MAX_PREVIEW_ROWS:
        raise ValueError(f"a preview holds from 1 to {MAX_PREVIEW_ROWS} rows")
    candidate_events = raw_events.where(_smallest_ids_filter(raw_events, n_rows))
    ids = (
        candidate_events.select("unique_id")
        .distinct()
        .orderBy("unique_id")
        .limit(n_rows)
    )
    sorted_ids = ids.agg(sort_array(collect_list("unique_id")).alias("ids"))
    id_positions = sorted_ids.select(posexplode("ids").alias("position", "unique_id"))
    posts = get_latest_posts(candidate_events).join(
        broadcast(id_positions), "unique_id"
    )
    return posts.select((col("position") + 1).alias("position"), *SERVING_COLUMNS)


def _smallest_ids_filter(events: DataFrame, n_ids: int) -> Column:
    """Build a file-skipping predicate that matches the ``n_ids`` smallest ids and few others.

    Each hash bucket has a distinct minimum id, so the n-th smallest minimum is an upper bound on
    the n-th smallest id. Computing it shuffles one row per bucket and task instead of one per post.
    """
    bucket = pmod(xxhash64("unique_id"), 4 * n_ids)
    bucket_min_ids = events.groupBy(bucket).agg(F.min("unique_id").alias("id"))
    smallest = bucket_min_ids.orderBy("id").head(n_ids)
    return col("unique_id") <= smallest[-1].id if len(smallest) == n_ids else lit(True)


def version_history(events: DataFrame) -> DataFrame:
    """Build each post's SCD Type 2 history. A change to a versioned field starts a new version."""
    return Stretches.find(events, "unique_id", event_order()).apart(events, _versions)


def _versions(events: DataFrame, stretches: Stretches) -> DataFrame:
    content = struct(*VERSIONED_FIELDS)
    ingested_at = col("ingested_at")
    deduplicated = deduplicate_events(
        events, "unique_id", "ingested_at", *VERSIONED_FIELDS
    )
    lagged = stretches.with_previous(deduplicated, previous=content)
    flagged = lagged.withColumn("opens", ~content.eqNullSafe(col("previous"))).drop(
        "previous"
    )
    is_start = col("opens")
    version = col("version")
    versioned = stretches.with_running(
        flagged, version=running_sum(is_start.cast("int"))
    )

    # Emit a version's first event twice, so that it also sets the previous version's valid_to.
    end_flags = when(is_start & (version > 1), lit([False, True])).otherwise(
        lit([False])
    )
    is_end = col("ends")
    return (
        versioned.withColumn("ends", explode(end_flags))
        .groupBy(
            "unique_id", (version - is_end.cast("int")).cast("int").alias("version")
        )
        .agg(
            first(when(is_start & ~is_end, content), ignorenulls=True).alias("content"),
            F.min(ingested_at).alias("valid_from"),
            F.max(when(is_end, ingested_at)).alias("valid_to"),
            count_if(~is_end).alias("n_events"),
        )
        .select(
            "unique_id", "version", "content.*", "valid_from", "valid_to", "n_events"
        )
    )


def snapshot_as_of(events: DataFrame, as_of: datetime) -> DataFrame:
    """Reconstruct the serving table at ``as_of``, flagging posts that have changed since.

    For later events, a fingerprint is shuffled instead of the full content.
    """
    in_snapshot = col("ingested_at") <= as_of
    snapshot = latest_per_key(events.where(in_snapshot), ["unique_id"])
    later_events = events.where(~in_snapshot).withColumn(
        "now", fingerprint(SERVING_COLUMNS)
    )
    current = latest_per_key(later_events, ["unique_id"]).select("unique_id", "now")
    is_changed = isnotnull("now") & (col("now") != fingerprint(SERVING_COLUMNS))
    flagged = snapshot.join(current, "unique_id", "left").withColumn(
        "changed_since", is_changed
    )
    return select_serving_columns(flagged, "ingested_at", "changed_since")


def last_non_null_fields(
    events: DataFrame, fields: Sequence[str] = tuple(PLACEHOLDERS)
) -> DataFrame:
    """Return each post's last non-null value per field and how many came from older events."""
    sort_key = struct(*ENVELOPE_COLUMNS)
    values = [
        max_by(field, when(isnotnull(field), sort_key)).alias(field) for field in fields
    ]
    n_non_null = sum(isnotnull(field).cast("int") for field in fields)
    return (
        events.groupBy("unique_id")
        .agg(*values, max_by(n_non_null, sort_key).alias("n_in_latest"))
        .select(
            "unique_id", *fields, (n_non_null - col("n_in_latest")).alias("n_repaired")
        )
    )
