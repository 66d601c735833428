"""Decode JSON messages into event columns. All functions support batch and streaming DataFrames."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, isnotnull, json_tuple, when

from postflow.functions.fields import any_null, null_fields
from postflow.functions.json_values import normalize_json_object
from postflow.schema import ENVELOPE_COLUMNS, EVENT_FIELDS, EVENT_TYPES


def decode(
    messages: DataFrame,
    column: str,
    types: Mapping[str, str] = EVENT_TYPES,
    fields: Sequence[str] | None = None,
) -> DataFrame:
    """Parse a string or binary JSON column, adding its fields and a ``malformed`` flag.

    A message is malformed unless it is exactly one UTF-8 JSON object with no duplicate keys at any
    depth. No rows are dropped. Missing or mistyped fields become null without affecting the others;
    unknown keys are ignored. ``fields`` selects the fields to extract (default: all of ``types``).
    """
    normalized = messages.withColumn("_plain", normalize_json_object(column, types))
    names = fields or list(types)
    # json_tuple is a generator, so the optimizer does not inline it into downstream field filters.
    parsed = normalized.select(
        "*", json_tuple("_plain", *names).alias(*(f"_{name}" for name in names))
    )
    input_columns = (f"`{name}`" for name in messages.columns)
    typed_columns = (
        f"try_cast(`_{name}` AS {types[name]}) AS `{name}`" for name in names
    )
    return parsed.selectExpr(
        *input_columns, *typed_columns, "_plain IS NULL AS malformed"
    )


def is_usable() -> Column:
    """Return whether a decoded message has a ``unique_id`` that identifies its post."""
    return isnotnull("unique_id")


def message_status() -> Column:
    """Classify a decoded message as ``malformed``, ``no_id`` or ``usable``."""
    return (
        when(col("malformed"), "malformed")
        .when(is_usable(), "usable")
        .otherwise("no_id")
    )


def decode_usable_events(records: DataFrame) -> DataFrame:
    """Decode topic records and return the raw fields and envelope of those with a post ID."""
    return (
        decode(records, "payload")
        .where(is_usable())
        .select(*EVENT_FIELDS, *ENVELOPE_COLUMNS)
    )


def validate_messages(messages: DataFrame, column: str) -> DataFrame:
    """Decode messages and check that each has all twelve fields.

    ``reason`` is null for valid messages and otherwise ``malformed`` or ``bad_fields``. For
    ``bad_fields``, ``failing_fields`` lists the missing or invalid fields.
    """
    is_malformed = col("malformed")
    failing_fields = when(is_malformed, array()).otherwise(null_fields(EVENT_FIELDS))
    reason = when(is_malformed, "malformed").when(any_null(EVENT_FIELDS), "bad_fields")
    validation_columns = {"reason": reason, "failing_fields": failing_fields}
    return decode(messages, column).withColumns(validation_columns).drop("malformed")
