"""Event cleaning shared by the batch and streaming pipelines."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from postflow.functions.followers import FOLLOWER_RULES
from postflow.schema import SERVING_COLUMNS

# Placeholder strings that producers send for missing values.
PLACEHOLDERS = {
    "title": ("No Title Data Available",),
    "description": (
        "No description available",
        "No description available Story format",
    ),
    "poster_name": ("User Info Error",),
    "follower_count": ("User Info Error",),
    "tag_list": ("N,o, ,T,a,g,s, ,A,v,a,i,l,a,b,l,e",),
    "image_src": ("Image src error.",),
}


def nullify_placeholders(
    events: DataFrame, placeholders: Mapping[str, Sequence[str]] = PLACEHOLDERS
) -> DataFrame:
    """Replace values that exactly match one of their field's placeholders with null."""
    return events.withColumns(
        {
            field: when(~col(field).isin(*values), col(field))
            for field, values in placeholders.items()
        }
    )


def clean_events(
    events: DataFrame,
    follower_rule: str = "exact",
    placeholders: Mapping[str, Sequence[str]] = PLACEHOLDERS,
) -> DataFrame:
    """Clean raw events row by row, without a shuffle; other columns pass through.

    Placeholders become null, ``follower_count`` is parsed with the ``exact`` or ``legacy`` rule,
    and ``index`` is renamed to ``index_id``. Both ``index_id`` and ``downloaded`` are cast to
    32-bit integers and become null on overflow.
    """
    if follower_rule not in FOLLOWER_RULES:
        raise ValueError(f"follower_rule must be one of {tuple(FOLLOWER_RULES)}")
    numeric_columns = {
        "follower_count": FOLLOWER_RULES[follower_rule]("follower_count").cast(
            "bigint"
        ),
        "index": col("index").try_cast("int"),
        "downloaded": col("downloaded").try_cast("int"),
    }
    cleaned = nullify_placeholders(events, placeholders).withColumns(numeric_columns)
    return cleaned.withColumnRenamed("index", "index_id")


def select_serving_columns(cleaned: DataFrame, *extra_columns: str) -> DataFrame:
    """Select the serving table's columns in schema order, followed by ``extra_columns``."""
    return cleaned.select(*SERVING_COLUMNS, *extra_columns)
