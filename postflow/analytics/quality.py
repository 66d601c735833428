"""Data quality checks for event payloads and the document store."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    equal_null,
    explode,
    expr,
    isnotnull,
    isnull,
    lower,
    octet_length,
    trim,
    when,
)

from postflow.functions.fields import any_null, document_key
from postflow.functions.followers import (
    exact_followers,
    expand_unit,
    legacy_followers,
    unit_suffix,
)
from postflow.functions.json_values import json_type, object_members
from postflow.functions.periods import period_start
from postflow.operators.cleaning import PLACEHOLDERS
from postflow.operators.decoding import decode, is_usable, message_status
from postflow.operators.events import deduplicate_events
from postflow.operators.joins import salted_join
from postflow.operators.ranking import top_k
from postflow.schema import EVENT_FIELDS, EVENT_TYPES, RECORD_KEY
from postflow.workspace import materialize_counted

MEDIA_TYPES = ("image", "video")
GROUPING_FIELDS = ("category", "poster_name", "is_image_or_video")


def follower_conversions(raw_events: DataFrame) -> DataFrame:
    """Parse each distinct follower count with the legacy and exact rules, and flag mismatches."""
    follower_col = "follower_count"
    return (
        deduplicate_events(raw_events.where(isnotnull(follower_col)), follower_col)
        .groupBy(follower_col)
        .agg(count("*").alias("n_events"))
        .withColumns(
            {
                "suffix": unit_suffix(follower_col),
                "expanded": expand_unit(follower_col),
                "legacy_count": legacy_followers(follower_col),
                "exact_count": exact_followers(follower_col),
            }
        )
        .withColumn("differs", ~equal_null("legacy_count", "exact_count"))
    )


def missing_values(raw_events: DataFrame) -> DataFrame:
    """Count events with null, placeholder or empty values per month and field."""
    null, placeholder, empty, present = range(4)
    # Encode each field as a state code before the shuffle.
    state_exprs = {
        field: when(isnull(field), null)
        .when(col(field).isin(*values), placeholder)
        .when(col(field) == "", empty)
        .otherwise(present)
        for field, values in PLACEHOLDERS.items()
    }
    month = period_start("ingested_at", "month")
    encoded = raw_events.withColumns({"month_start": month, **state_exprs})
    state_by_metric = {"n_null": null, "n_placeholder": placeholder, "n_empty": empty}
    return (
        deduplicate_events(encoded, "month_start", *state_exprs)
        .groupBy("month_start", *state_exprs)
        .count()
        .unpivot(["month_start", "count"], list(state_exprs), "field_name", "state")
        .groupBy("month_start", "field_name")
        .agg(
            F.sum("count").alias("n_events"),
            *(
                F.sum(when(col("state") == state, col("count")).otherwise(0)).alias(
                    name
                )
                for name, state in state_by_metric.items()
            ),
        )
        .withColumn("missing_share", expr("(n_null + n_placeholder) / n_events"))
    )


def rule_violations(raw_events: DataFrame) -> DataFrame:
    """Find values that violate a rule not enforced at ingestion or that cleaning would discard."""
    followers = col("follower_count")
    is_parseable = exact_followers("follower_count").isNotNull()
    rules = {
        "downloaded": col("downloaded").isin(0, 1),
        "is_image_or_video": col("is_image_or_video").isin(*MEDIA_TYPES),
        "index": col("index").between(-(2**31), 2**31 - 1),
        "follower_count": followers.isin(*PLACEHOLDERS["follower_count"])
        | is_parseable,
    }
    violations = {
        name: when(~is_valid, col(name).cast("string"))
        for name, is_valid in rules.items()
    }
    return (
        raw_events.withColumns(violations)
        .unpivot([*RECORD_KEY, "unique_id"], list(rules), "field_name", "bad_value")
        .where(isnotnull("bad_value"))
        .select(*RECORD_KEY, "field_name", "unique_id", "bad_value")
        .distinct()
    )


def spelling_variants(
    events: DataFrame, fields: Sequence[str] = GROUPING_FIELDS
) -> DataFrame:
    """Find values that differ from the most common spelling only in case or surrounding spaces.

    Reports compare strings exactly, so a variant's events are not counted under the canonical value.
    """
    counts = materialize_counted(
        deduplicate_events(events, *fields)
        .unpivot([], list(fields), "field_name", "spelling")
        .where(isnotnull("spelling"))
        .groupBy("field_name", "spelling")
        .agg(count("*").alias("n_events"), lower(trim("spelling")).alias("folded")),
        "spellings",
    )
    join_keys = ["field_name", "folded"]
    canonical = top_k(
        counts.rows, join_keys, [desc("n_events"), "spelling"], 1
    ).selectExpr(*join_keys, "spelling AS usual_spelling", "n_events AS n_usual_events")
    joined = salted_join(
        counts.rows, canonical, join_keys, ["spelling"], n_facts=counts.count
    )
    return joined.where("spelling != usual_spelling").drop("folded")


def schema_drift(records: DataFrame) -> DataFrame:
    """List the topic's top-level JSON keys and types, when seen, and if they match the schema."""
    field_name = col("field_name")
    actual_type = col("json_type")
    numeric_fields = [
        field for field, data_type in EVENT_TYPES.items() if data_type == "bigint"
    ]
    expected_type = when(field_name.isin(numeric_fields), "number").when(
        field_name.isin(*EVENT_FIELDS), "string"
    )
    members = explode(object_members("payload")).alias("field_name", "value")
    return (
        records.select("ingested_at", members)
        .groupBy(field_name, json_type("value").alias("json_type"))
        .agg(
            count("*").alias("n_messages"),
            F.min("ingested_at").alias("first_seen"),
            F.max("ingested_at").alias("last_seen"),
        )
        .withColumn("expected", actual_type.eqNullSafe(expected_type))
    )


def document_problems(documents: DataFrame) -> DataFrame:
    """Find documents that are malformed, stored under the wrong key or incomplete."""
    problem = (
        when(~is_usable(), message_status())
        .when(col("object_key") != document_key("unique_id"), "wrong_key")
        .when(any_null(EVENT_FIELDS), "incomplete")
    )
    body_bytes = octet_length("body").alias("body_bytes")
    return (
        decode(documents, "body")
        .select(
            "object_key",
            problem.alias("problem"),
            "unique_id",
            body_bytes,
            "modified_at",
        )
        .where(isnotnull("problem"))
    )
