"""Builders for small test inputs. All posts, profiles and URLs are synthetic."""

import json
import uuid
from collections.abc import Iterable, Mapping, Sequence
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from postflow.schema import (
    DOCUMENT_SCHEMA,
    ERASURE_SCHEMA,
    EVENT_SCHEMA,
    RAW_EVENT_SCHEMA,
    RECORD_SCHEMA,
    REQUEST_SCHEMA,
)

SCHEMAS = {
    "post_events": RAW_EVENT_SCHEMA,
    "post_log": RECORD_SCHEMA,
    "post_requests": REQUEST_SCHEMA,
    "archive_objects": DOCUMENT_SCHEMA,
    "source_posts": EVENT_SCHEMA,
    "erasure_requests": ERASURE_SCHEMA,
}

START_TIME = datetime(2024, 1, 1, 10, tzinfo=UTC)


def at_minute(minutes: float) -> datetime:
    return START_TIME + timedelta(minutes=minutes)


def make_post(**changes) -> dict:
    return {
        "category": "travel",
        "index": 7,
        "unique_id": "post-7",
        "title": "Café walk",
        "description": "A day out",
        "poster_name": "user_1",
        "follower_count": "25k",
        "tag_list": "city,food",
        "is_image_or_video": "image",
        "image_src": "https://img.example.com/7.jpg",
        "downloaded": 1,
        "save_location": "/data/travel",
    } | changes


def make_post_json(**changes) -> str:
    return json.dumps(make_post(**changes))


def make_envelope(offset: int, at: datetime = START_TIME, partition: int = 0) -> dict:
    return {"ingested_at": at, "src_partition": partition, "src_offset": offset}


def raw_event(
    offset: int, at: datetime = START_TIME, partition: int = 0, **changes
) -> dict:
    return make_post(**changes) | make_envelope(offset, at, partition)


def make_record(
    offset: int, at: datetime = START_TIME, partition: int = 0, **changes
) -> dict:
    return make_envelope(offset, at, partition) | {
        "topic": "posts",
        "payload": make_post_json(**changes).encode(),
    }


def make_dataframe(
    spark: SparkSession, rows: Iterable[Mapping | Sequence], schema: str
) -> DataFrame:
    return spark.createDataFrame(_to_arrow_table(rows, schema), schema)


def write_rows(
    directory: Path | str, rows: Iterable[Mapping | Sequence], schema: str
) -> None:
    """Atomically add a Parquet file to a directory so running streams never see a partial file."""
    temp_path = Path(directory) / "_draft"
    temp_path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(_to_arrow_table(rows, schema), temp_path)
    temp_path.rename(temp_path.with_name(f"{uuid.uuid4().hex}.parquet"))


def _to_arrow_table(rows: Iterable[Mapping | Sequence], schema: str) -> pa.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    row_dicts = [
        row if isinstance(row, Mapping) else dict(zip(arrow_schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(row_dicts, arrow_schema)
