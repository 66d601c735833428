"""Repair messages whose producers used alternative field names or omitted optional fields."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, array_except, col, expr, when

from postflow.functions.fields import null_fields
from postflow.functions.json_values import to_ascii_json, coerce_members, object_members
from postflow.operators.cleaning import PLACEHOLDERS
from postflow.operators.decoding import decode
from postflow.schema import EVENT_FIELDS, EVENT_TYPES

# Maps a canonical field name to the alias that some producers use for it.
FIELD_ALIASES = {"index": "index_id", "is_image_or_video": "image_or_video"}


def repair_messages(messages: DataFrame, input_col: str, output_col: str) -> DataFrame:
    """Add the repaired JSON as ``output_col``, and list the recovered fields in ``mended_fields``.

    An absent field falls back to its alias, then to an ASCII case-insensitive key match if there is
    exactly one. If it is still absent or null, it defaults to its placeholder, if it has one.
    Values of the wrong type are not repaired. Malformed messages cannot be repaired and yield null.
    """
    lowercase_key = f"translate(key, '{ascii_uppercase}', '{ascii_lowercase}')"
    member_maps = {"_members": object_members(input_col)}
    member_maps |= {
        f"_as_{dtype}": coerce_members(input_col, dtype)
        for dtype in set(EVENT_TYPES.values())
    }
    fields = {}
    for name, dtype in EVENT_TYPES.items():
        matching_keys = f"filter(map_keys(_members), key -> {lowercase_key} = '{name}')"
        key = f"""CASE
            WHEN map_contains_key(_members, '{name}') THEN '{name}'
            WHEN map_contains_key(_members, '{FIELD_ALIASES.get(name, name)}')
                THEN '{FIELD_ALIASES.get(name, name)}'
            WHEN size({matching_keys}) = 1 THEN {matching_keys}[0]
        END"""
        value = expr(f"try_cast(_as_{dtype}[{key}] AS {dtype})")
        if name in PLACEHOLDERS:
            is_missing = expr(
                f"_members[{key}] IS NULL OR is_variant_null(_members[{key}])"
            )
            value = when(is_missing, PLACEHOLDERS[name][0]).otherwise(value)
        fields[name] = value

    decoded = decode(messages, input_col).withColumn(
        "_failing", null_fields(EVENT_FIELDS)
    )
    repaired_fields = array_except("_failing", null_fields(EVENT_FIELDS))
    is_malformed = col("malformed")
    return (
        decoded.withColumns(member_maps)
        .withColumns(fields)
        .select(
            *messages.columns,
            when(~is_malformed, to_ascii_json(EVENT_FIELDS)).alias(output_col),
            when(is_malformed, array())
            .otherwise(repaired_fields)
            .alias("mended_fields"),
        )
    )
