"""Row-level data exploration and ad hoc queries."""

import math
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from postflow.analytics import history
from postflow.analytics.adhoc import run_sql
from postflow.operators import positions
from postflow.plans.inputs import InputTables
from postflow.schema import SOURCE_ORDER

MEDIA_USE_BY_LARGE_POSTERS = """
    SELECT category,
           count(*) AS n_large,
           count_if(is_image_or_video = :media) AS n_matching,
           count(DISTINCT if(is_image_or_video = :media, poster_name, NULL)) AS n_profiles,
           count_if(is_image_or_video = :media) / count(*) AS matching_share
    FROM posts
    WHERE category IS NOT NULL AND follower_count >= :min_followers
    GROUP BY category
"""


def adhoc_sql_report(
    spark: SparkSession,
    data_dir: str,
    media: str = "video",
    min_followers: int = 10_000,
) -> DataFrame:
    """Run an example SQL query: media type usage by category among posters with many followers.

    ``n_large`` counts the posts with at least ``min_followers``, and ``n_matching`` counts the
    subset whose media type is ``media``.
    """
    tables = {"posts": InputTables(spark, data_dir).posts()}
    parameters = {"media": media, "min_followers": min_followers}
    return run_sql(spark, MEDIA_USE_BY_LARGE_POSTERS, tables, parameters)


def serving_preview(spark: SparkSession, data_dir: str, n_rows: int = 500) -> DataFrame:
    """Return a deterministic preview of the cleaned rows as they would be loaded.

    The preview contains the posts with the lowest IDs, numbered by ``position`` from 1.
    """
    return history.preview(InputTables(spark, data_dir).raw_events(), n_rows)


def serving_snapshot_as_of(
    spark: SparkSession,
    data_dir: str,
    moment: datetime = datetime(2024, 7, 1, 10, tzinfo=UTC),
) -> DataFrame:
    """Return a point-in-time snapshot of the serving table, flagging posts that changed later.

    Each post uses its latest event at or before ``moment``. ``changed_since`` compares that event
    with the post's latest event overall.
    """
    return history.snapshot_as_of(InputTables(spark, data_dir).events(), moment)


def post_field_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward-fill the values missing from each post's latest event using its earlier events.

    Each field that can hold a placeholder takes its last known value. ``n_repaired`` counts the
    filled fields.
    """
    return history.last_non_null_fields(InputTables(spark, data_dir).events())


def source_page(
    spark: SparkSession, data_dir: str, offset: int | None = None, limit: int = 500
) -> DataFrame:
    """Return a deterministically ordered page of the source table, by default from its midpoint.

    Rows are ordered by index, ID and then all other columns, and numbered by ``position`` from 0,
    so pages neither overlap nor skip rows.
    """
    rows = InputTables(spark, data_dir).source_rows()
    start_offset = rows.count() // 2 if offset is None else offset
    return positions.paginate(rows, SOURCE_ORDER, start_offset, limit)


def source_resample(
    spark: SparkSession, data_dir: str, draws: int | None = None, seed: int = 100
) -> DataFrame:
    """Sample the source table deterministically with replacement, by default 10% of its size.

    Each ``draw`` includes the sampled row and its ``position``. The sample depends on the seed and
    the data, not on the storage layout.
    """
    numbered = positions.number_rows(
        InputTables(spark, data_dir).source_rows(), SOURCE_ORDER
    )
    sample_size = math.ceil(numbered.count / 10) if draws is None else draws
    return positions.resample(numbered, sample_size, seed)
