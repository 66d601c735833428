"""Readers for the input tables, each stored as ``<table>.parquet`` in the data directory."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from postflow.operators.cleaning import clean_events
from postflow.operators.events import get_latest_posts, live_events
from postflow.schema import (
    DOCUMENT_SCHEMA,
    ERASURE_SCHEMA,
    EVENT_SCHEMA,
    RAW_EVENT_SCHEMA,
    RECORD_SCHEMA,
    REQUEST_SCHEMA,
)
from postflow.sources.messages import read_messages, stream_messages
from postflow.sources.topics import ParquetTopic


@dataclass(frozen=True)
class InputTables:
    """Input table readers. Explicit schemas avoid an extra Spark job for schema inference."""

    spark: SparkSession
    data_dir: str

    def source_rows(self) -> DataFrame:
        """Read ``source_posts``, the source table that posts are produced from."""
        return self._read("source_posts", EVENT_SCHEMA)

    def requests(self) -> DataFrame:
        """Read ``post_requests``, the request bodies received by the ingest gateway."""
        return read_messages(self.spark, self._path("post_requests"), REQUEST_SCHEMA)

    def request_stream(self) -> DataFrame:
        """Read ``post_requests`` as a streaming DataFrame."""
        return stream_messages(self.spark, self._path("post_requests"), REQUEST_SCHEMA)

    def topic(self) -> ParquetTopic:
        """Return the topic whose retained records are stored in ``post_log``."""
        return ParquetTopic(self.spark, self._path("post_log"))

    def records(self) -> DataFrame:
        """Read the raw topic records, for reports that do not parse the payload."""
        return self._read("post_log", RECORD_SCHEMA)

    def live_events(self) -> DataFrame:
        """Return the valid topic records as decoded, cleaned events."""
        return live_events(self.topic().read())

    def event_stream(self) -> DataFrame:
        """Stream the live events, starting from the earliest offset."""
        return live_events(self.topic().subscribe())

    def documents(self) -> DataFrame:
        """Read ``archive_objects``, the document store, with one row per document."""
        return read_messages(self.spark, self._path("archive_objects"), DOCUMENT_SCHEMA)

    def raw_events(self) -> DataFrame:
        """Read ``post_events``, the raw event archive."""
        return self._read("post_events", RAW_EVENT_SCHEMA)

    def events(self) -> DataFrame:
        """Return the archived events, cleaned but not deduplicated."""
        return clean_events(self.raw_events())

    def posts(self) -> DataFrame:
        """Return the latest archived event for each post, cleaned."""
        return get_latest_posts(self.raw_events())

    def erasure_requests(self) -> DataFrame:
        """Read ``erasure_requests``, the timestamped requests to delete a profile's posts."""
        return self._read("erasure_requests", ERASURE_SCHEMA)

    def _path(self, table_name: str) -> str:
        return f"{self.data_dir}/{table_name}.parquet"

    def _read(self, table_name: str, schema: str) -> DataFrame:
        return self.spark.read.schema(schema).parquet(self._path(table_name))
