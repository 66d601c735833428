"""A deployment's data stores, configured in a TOML file, and the jobs that run against them."""

import os
import tomllib
from collections.abc import Callable, Mapping
from datetime import date
from functools import partial
from pathlib import Path
from string import Template
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from postflow import filesystem
from postflow.analytics.adhoc import run_sql_with_lazy_tables
from postflow.functions.periods import utc_midnight
from postflow.jobs import archive, ingest, republish, serving
from postflow.jobs.backfill import CleanedHistory
from postflow.jobs.daily import (
    EventArchive,
    drain_and_refresh,
    drain_and_refresh_documents,
)
from postflow.jobs.erasure import erase_profiles
from postflow.jobs.warehouse import Warehouse
from postflow.operators import positions
from postflow.operators.cleaning import clean_events
from postflow.operators.decoding import decode_usable_events
from postflow.operators.events import get_latest_posts, live_events
from postflow.schema import (
    ERASURE_SCHEMA,
    EVENT_SCHEMA,
    RAW_EVENT_SCHEMA,
    REQUEST_SCHEMA,
    SERVING_SCHEMA,
    SOURCE_ORDER,
)
from postflow.sources.cassandra import CassandraTable
from postflow.sources.documents import read_documents
from postflow.sources.messages import read_messages, stream_messages
from postflow.sources.relational import Database, RelationalRecordTable, RelationalTable
from postflow.sources.tables import ParquetTable, Table, list_superseded_versions
from postflow.sources.topics import KafkaTopic, ParquetTopic, StartingOffsets, Topic
from postflow.streaming import monitoring, posts, profiles, sessions
from postflow.streaming.live_load import LIVE_SCHEMA, load_live_table
from postflow.streaming.view import LiveView

# Live views whose only input is the topic.
LIVE_VIEWS: dict[str, Callable[[SparkSession, str], LiveView]] = {
    "profile_popularity": profiles.ProfilePopularity,
    "closed_profile_windows": profiles.ClosedProfileWindows,
    "top_profiles": profiles.TopProfiles,
    "posting_sessions": sessions.PostingSessions,
    "latest_posts": posts.LatestPosts,
    "first_sends": posts.ResendFilter,
    "category_totals": posts.CategoryTotals,
    "daily_reach": monitoring.DailyReach,
}


class SettingsError(ValueError):
    """Raised when a setting required by a job is missing or invalid."""


class Deployment:
    """The data stores and jobs of a deployment. See ``examples/`` for sample settings.

    Each job reads only the settings it needs. Its checkpoints and quarantined rows are stored in
    its own directory under ``folders.state``.
    """

    def __init__(self, spark: SparkSession, settings: Mapping[str, Any]):
        self._spark = spark
        self._settings = settings
        self._follower_rule = self._get("follower_rule", "exact")

    @classmethod
    def from_file(cls, spark: SparkSession, path: str) -> "Deployment":
        """Load settings from TOML. ``${NAME}`` in a value expands to an environment variable."""
        try:
            return cls(spark, tomllib.loads(Path(path).read_text(encoding="utf-8")))
        except (OSError, tomllib.TOMLDecodeError) as error:
            raise SettingsError(f"cannot read {path}: {error}") from error

    def ingest(self, interval: str | None = None) -> None:
        """Validate the pending requests and publish the accepted ones to the topic."""
        requests = stream_messages(
            self._spark, self._get("folders.requests"), REQUEST_SCHEMA
        )
        checkpoint_dir, quarantine_dir = self._folders_of("ingest")
        ingest.ingest_request_stream(
            requests, self.topic(), quarantine_dir, checkpoint_dir, interval
        )

    def recover_rejected(self) -> None:
        """Repair requests rejected during ingestion and publish those that pass validation."""
        _, quarantine_dir = self._folders_of("ingest")
        republish.recover_rejected(self._spark, quarantine_dir, self.topic())

    def resend(self, since: date) -> None:
        """Republish accepted but undelivered requests received on or after a given date."""
        requests = read_messages(
            self._spark, self._get("folders.requests"), REQUEST_SCHEMA
        )
        recent_requests = requests.where(requests["received_at"] >= utc_midnight(since))
        outbox_dir = f"{self._get('folders.state')}/resend/outbox"
        republish.resend_undelivered(recent_requests, self.topic(), outbox_dir)

    def replay(self) -> None:
        """Replay the archive, keyed by post, to the empty topic configured under ``replay``."""
        republish.replay_keyed(self.event_archive().read(), self.topic("replay"))

    def publish_source(self, draws: int | None = None, seed: int = 100) -> None:
        """Publish the source table to the topic, either in full or sampled with replacement."""
        source_df = self.source_rows()
        if draws is not None:
            source_df = positions.resample(
                positions.number_rows(source_df, SOURCE_ORDER), draws, seed
            )
        _, quarantine_dir = self._folders_of("publish-source")
        ingest.publish_source_rows(source_df, self.topic(), quarantine_dir)

    def archive_records(self, interval: str | None = None) -> None:
        """Archive the topic's pending records byte for byte, partitioned by day."""
        checkpoint_dir, _ = self._folders_of("archive-records")
        archive.drain_records(
            self.topic(), self._get("folders.records"), checkpoint_dir, interval
        )

    def load_documents(self) -> None:
        """Overwrite the serving table with cleaned documents from a directory."""
        target, (_, quarantine_dir) = self.serving_table(), self._folders_of(
            "load-documents"
        )
        serving.load_documents(
            self.documents(), target, quarantine_dir, self._follower_rule
        )

    def load_live(
        self, start: StartingOffsets = "earliest", interval: str | None = None
    ) -> None:
        """Clean the topic's pending events and append them to the live table."""
        state_dirs = self._folders_of("load-live")
        target = self.live_table()
        load_live_table(
            self.topic(), start, target, *state_dirs, self._follower_rule, interval
        )

    def daily(self) -> None:
        """Drain the topic into the event archive, then rebuild the serving table from it."""
        stores = self.topic(), self.event_archive(), self.serving_table()
        drain_and_refresh(*stores, *self._folders_of("daily"), self._follower_rule)

    def daily_documents(self) -> None:
        """Drain the topic into the document store, then rebuild the serving table from it."""
        stores = self.topic(), self.document_store(), self.serving_table()
        state_dirs = self._folders_of("daily-documents")
        drain_and_refresh_documents(*stores, *state_dirs, self._follower_rule)

    def load_warehouse(self, load_id: int, source: str = "topic") -> None:
        """Load events from the topic or the archive into the fact and dimension tables."""
        if source == "topic":
            events = decode_usable_events(self.topic().read())
        else:
            events = self.event_archive().read()
        self.warehouse().load(clean_events(events, self._follower_rule), load_id)

    def backfill(self, first: date, last: date, run_id: int) -> None:
        """Rebuild the cleaned history from the event archive for a range of months."""
        self.cleaned_history().backfill(
            self.event_archive().read(), first, last, run_id
        )

    def erase(self) -> list[str]:
        """Process erasure requests and return the paths of old versions that remain."""
        tables = self.serving_table(), self.live_table()
        if not all(isinstance(table, ParquetTable) for table in tables):
            raise SettingsError(
                "erasure needs serving and live tables that are kept as Parquet"
            )
        if self._get("folders.documents", "") and not self.documents().isEmpty():
            raise SettingsError("erasure cannot change the files in folders.documents")
        requests = self._spark.read.schema(ERASURE_SCHEMA).parquet(
            self._get("folders.erasures")
        )
        events = ParquetTable(
            self._spark, self._get("folders.events"), RAW_EVENT_SCHEMA
        )
        stores = events, self.document_store().puts, tables
        ledger_path = f"{self._get('folders.state')}/erase/ledger"
        return erase_profiles(requests, self.topic(), *stores, ledger_path)

    def follow(self, view: str, interval: str | None = None) -> None:
        """Update a live view with new events from the topic."""
        live_view = self.live_view(view)
        live_view.follow(
            live_events(self.topic().subscribe(), self._follower_rule), interval
        )

    def sql(self, query: str, parameters: Mapping[str, Any] | None = None) -> DataFrame:
        """Run SQL against the stores and live views, opening only those the query references."""
        readers = {
            "source": self.source_rows,
            "topic": lambda: live_events(self.topic().read(), self._follower_rule),
            "documents": self.documents,
            "document_store": lambda: self.document_store().read(),
            "archive": lambda: self.event_archive().read(),
            "posts": lambda: get_latest_posts(
                self.event_archive().read(), self._follower_rule
            ),
            "history": lambda: self.cleaned_history().read(),
            "serving": lambda: self.serving_table().read(),
            "live": lambda: self.live_table().read(),
        }
        readers |= {name: partial(self._read_live_view, name) for name in LIVE_VIEWS}
        readers |= {
            name: partial(self._read_warehouse, name) for name in Warehouse.TABLES
        }
        return run_sql_with_lazy_tables(self._spark, query, readers, parameters)

    def old_versions(self) -> list[str]:
        """List the paths of superseded or compacted table versions, which new readers ignore."""
        folder_names = ("events", "document_store", "warehouse", "state")
        path_keys = (
            "serving.path",
            "live.path",
            *(f"folders.{name}" for name in folder_names),
        )
        roots = filter(None, (self._get(key, "") for key in path_keys))
        patterns = (
            f"{root}/{'*/' * depth}batch-*" for root in roots for depth in range(4)
        )
        batches = (
            path
            for pattern in patterns
            for path in filesystem.glob(self._spark, pattern)
        )
        tables = sorted({path.rpartition("/")[0] for path in batches})
        old_paths = [
            path
            for table in tables
            for path in list_superseded_versions(self._spark, table)
        ]
        if self._get("folders.history", ""):
            old_paths += self.cleaned_history().hidden_paths()
        return old_paths

    def topic(self, section: str = "topic") -> Topic:
        """Return the topic configured in the given section."""
        topic_args = self._get(f"{section}.name", "posts"), self._get(
            f"{section}.partitions", 3
        )
        if self._store_of(section, "kafka", "parquet") == "parquet":
            return ParquetTopic(self._spark, self._get(f"{section}.path"), *topic_args)
        servers = self._get(f"{section}.bootstrap_servers")
        return KafkaTopic(
            self._spark, servers, *topic_args, self._get(f"{section}.options", {})
        )

    def source_rows(self) -> DataFrame:
        """Read the table configured in the ``source`` section."""
        if self._store_of("source", "jdbc", "parquet") == "parquet":
            return self._spark.read.schema(EVENT_SCHEMA).parquet(
                self._get("source.path")
            )
        database = self._database("source")
        split_by = self._get("source.split_by", database.quote("index"))
        spread_by = self._get(
            "source.spread_by", f"LENGTH({database.quote('description')})"
        )
        table_name = self._get("source.table")
        return RelationalTable(
            self._spark, database, table_name, split_by, spread_by
        ).read()

    def documents(self) -> DataFrame:
        """Read the JSON documents in ``folders.documents`` according to ``document_layout``."""
        layout = self._get("document_layout", "files")
        return read_documents(self._spark, self._get("folders.documents"), layout)

    def document_store(self) -> archive.DocumentStore:
        """Return the store in ``folders.document_store``, with any JSON documents as its base."""
        base_docs = self.documents() if self._get("folders.documents", "") else None
        return archive.DocumentStore(
            self._spark, self._get("folders.document_store"), base_docs
        )

    def warehouse(self) -> Warehouse:
        """Return the fact and dimension tables in ``folders.warehouse``."""
        return Warehouse(self._spark, self._get("folders.warehouse"))

    def event_archive(self) -> EventArchive:
        """Return the archive of decoded events in ``folders.events``."""
        return EventArchive(self._spark, self._get("folders.events"))

    def cleaned_history(self) -> CleanedHistory:
        """Return the cleaned event history in ``folders.history``, partitioned by month."""
        return CleanedHistory(
            self._spark, self._get("folders.history"), self._follower_rule
        )

    def serving_table(self) -> Table:
        """Return the table configured in the ``serving`` section."""
        store_type = self._store_of("serving", "cassandra", "jdbc", "parquet")
        if store_type == "parquet":
            return ParquetTable(self._spark, self._get("serving.path"), SERVING_SCHEMA)
        table_name = self._get("serving.table")
        if store_type == "jdbc":
            database = self._database("serving")
            return RelationalTable(
                self._spark, database, table_name, database.quote("index_id")
            )
        options = self._get("serving.options", {})
        return CassandraTable(
            self._spark, self._get("serving.keyspace"), table_name, options
        )

    def live_table(self) -> Table:
        """Return the table configured in the ``live`` section."""
        if self._store_of("live", "jdbc", "parquet") == "parquet":
            return ParquetTable(self._spark, self._get("live.path"), LIVE_SCHEMA)
        table_name = self._get("live.table")
        return RelationalRecordTable(
            self._spark, self._database("live"), table_name, LIVE_SCHEMA
        )

    def live_view(self, name: str) -> LiveView:
        """Return the view registered under ``name`` in ``LIVE_VIEWS``."""
        return LIVE_VIEWS[name](
            self._spark, f"{self._get('folders.state')}/views/{name}"
        )

    def _read_live_view(self, name: str) -> DataFrame:
        return self.live_view(name).read()

    def _read_warehouse(self, table_name: str) -> DataFrame:
        return getattr(self.warehouse(), table_name).read()

    def _folders_of(self, job_name: str) -> tuple[str, str]:
        job_dir = f"{self._get('folders.state')}/{job_name}"
        return f"{job_dir}/progress", f"{job_dir}/quarantine"

    def _database(self, section: str) -> Database:
        max_connections = self._get(
            f"{section}.max_connections", Database.max_connections
        )
        options = self._get(f"{section}.options", {})
        return Database(self._get(f"{section}.url"), options, max_connections)

    def _store_of(self, section: str, *choices: str) -> str:
        store_type = self._get(f"{section}.store")
        if store_type not in choices:
            raise SettingsError(
                f"{section}.store must be one of {choices}, not {store_type!r}"
            )
        return store_type

    def _get(self, name: str, default: Any = None) -> Any:
        section, _, key = name.rpartition(".")
        value = (self._settings.get(section, {}) if section else self._settings).get(
            key, default
        )
        if value is None:
            raise SettingsError(f"the setting {name} is missing")
        try:
            return _expand_env_vars(value)
        except KeyError as error:
            raise SettingsError(
                f"{name} needs the environment variable {error}"
            ) from None


def _expand_env_vars(value: Any) -> Any:
    if isinstance(value, Mapping):
        return {key: str(_expand_env_vars(entry)) for key, entry in value.items()}
    return Template(value).substitute(os.environ) if isinstance(value, str) else value
