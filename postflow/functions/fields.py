"""Column expressions for post event fields."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_remove,
    col,
    concat,
    expr,
    hll_sketch_agg,
    isnotnull,
    lit,
    lower,
    sha2,
    split,
    struct,
    to_json,
    trim,
    unhex,
    when,
    xxhash64,
)

from postflow.schema import ENVELOPE_COLUMNS


def tags(column: str) -> Column:
    """Split a comma-separated string into distinct, non-empty, trimmed, lowercase tags."""
    text = col(column)
    # Spark recompiles the separator regex for every row, but has a fast path for a plain comma.
    separator = when(text.contains(", ") | text.contains(" ,"), " *+, *+").otherwise(
        ","
    )
    tokens = split(trim(lower(text)), separator)
    return array_distinct(array_remove(tokens, ""))


def document_key(unique_id: Column | str) -> Column:
    """Build the document store key for a post."""
    return concat(lit("events/event-"), unique_id, lit(".json"))


def matching_condition_names(conditions: Mapping[str, str]) -> Column:
    """Return an array of the names whose SQL condition is true, in mapping order."""
    names_sql = ", ".join(
        f"if({predicate}, '{name}', '')" for name, predicate in conditions.items()
    )
    return expr(f"array_remove(array({names_sql}), '')")


def null_fields(fields: Sequence[str]) -> Column:
    """Return an array of the names of the fields that are null."""
    return matching_condition_names({field: f"`{field}` IS NULL" for field in fields})


def any_null(fields: Sequence[str]) -> Column:
    """Return a predicate that is true if any of the fields is null."""
    return expr(" OR ".join(f"`{field}` IS NULL" for field in fields))


def fingerprint(fields: Sequence[str]) -> Column:
    """Hash the fields with SHA-256 to compare wide rows without shuffling or storing their text."""
    return unhex(sha2(to_json(struct(*fields)), 256))


def latest_non_null(field: str) -> Column:
    """Aggregate to the latest non-null value of ``field``, together with its event's envelope.

    The result is a struct that sorts in event order, so ``max`` can merge partial aggregates.
    """
    return F.max(when(isnotnull(field), struct(*ENVELOPE_COLUMNS, field)))


def distinct_sketch(field: str) -> Column:
    """Aggregate ``field`` into a HyperLogLog sketch (at most 16 KB, 0.8% standard error).

    Values are hashed first because the sketch ignores empty strings, which must be counted here.
    """
    return hll_sketch_agg(when(isnotnull(field), xxhash64(field)), 14)
