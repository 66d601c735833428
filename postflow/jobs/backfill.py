"""Cleaned event history, partitioned by month, with backfills for any range of months."""

import uuid
from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from postflow import filesystem
from postflow.functions.periods import utc_midnight, period_start
from postflow.operators.cleaning import clean_events
from postflow.operators.events import deduplicate_and_partition_by_time
from postflow.schema import (
    CLEANED_COLUMNS,
    CLEANED_SCHEMA,
    ENVELOPE_COLUMNS,
    ENVELOPE_SCHEMA,
)
from postflow.sources.tables import create_empty_df

HISTORY_SCHEMA = f"{CLEANED_SCHEMA}, {ENVELOPE_SCHEMA}, ingest_month date, run_id int"


class CleanedHistory:
    """Archived events, deduplicated, cleaned and partitioned by ``ingest_month``.

    Each run writes a new ``version`` subpartition for its months, then commits a manifest listing
    the current version of every month. Updates are therefore atomic across months, a failed run has
    no visible effect, and existing files are never modified. Each row stores the ``run_id`` that
    wrote it.
    """

    def __init__(self, spark: SparkSession, path: str, follower_rule: str = "exact"):
        self._spark = spark
        self._path = filesystem.qualify_path(spark, path)
        self._follower_rule = follower_rule

    def read(self) -> DataFrame:
        """Read the current history. Filters on ``ingest_month`` use partition pruning."""
        partition_paths = self._current_folders()
        if not partition_paths:
            return create_empty_df(self._spark, HISTORY_SCHEMA)
        reader = self._spark.read.schema(f"{HISTORY_SCHEMA}, version string")
        history = reader.option("basePath", self._path).parquet(*partition_paths)
        return history.select(
            *CLEANED_COLUMNS, *ENVELOPE_COLUMNS, "ingest_month", "run_id"
        )

    def load(self, raw_events: DataFrame, run_id: int) -> None:
        """Overwrite the partition of every month present in ``raw_events``."""
        self._replace_months(raw_events, run_id)

    def backfill(
        self, raw_events: DataFrame, start_date: date, end_date: date, run_id: int
    ) -> None:
        """Overwrite only the monthly partitions from ``start_date`` to ``end_date``, inclusive."""
        if start_date > end_date:
            raise ValueError("the first month must not lie after the last")
        month_indices = range(
            start_date.year * 12 + start_date.month - 1,
            end_date.year * 12 + end_date.month + 1,
        )
        *months, end_exclusive = (
            date(index // 12, index % 12 + 1, 1) for index in month_indices
        )
        ingested_at = col("ingested_at")
        events_in_range = raw_events.where(
            (ingested_at >= utc_midnight(months[0]))
            & (ingested_at < utc_midnight(end_exclusive))
        )
        self._replace_months(
            events_in_range, run_id, {month.isoformat() for month in months}
        )

    def hidden_paths(self) -> list[str]:
        """List paths that new readers no longer use, for a retention job to delete between runs."""
        all_paths = filesystem.glob(self._spark, self._folder("*", "*"))
        return sorted(set(all_paths) - set(self._current_folders()))

    def _replace_months(
        self, raw_events: DataFrame, run_id: int, months_to_clear: Collection[str] = ()
    ) -> None:
        version = uuid.uuid4().hex[:16]
        metadata_columns = {
            "ingest_month": period_start("ingested_at", "month"),
            "version": lit(version),
            "run_id": lit(run_id),
        }
        events = clean_events(
            deduplicate_and_partition_by_time(raw_events), self._follower_rule
        )
        writer = (
            events.select(*CLEANED_COLUMNS, *ENVELOPE_COLUMNS)
            .withColumns(metadata_columns)
            .write.mode("append")
        )
        writer.partitionBy("ingest_month", "version").parquet(self._path)

        versions = {
            m: v for m, v in self._versions().items() if m not in months_to_clear
        }
        for partition_path in filesystem.glob(self._spark, self._folder("*", version)):
            versions[partition_path.split("/")[-2].removeprefix("ingest_month=")] = (
                version
            )
        manifest_path = f"{self._path}/_runs/{len(self._records()):08d}.json"
        filesystem.write_json(self._spark, manifest_path, versions)

    def _records(self) -> list[str]:
        return filesystem.glob(self._spark, f"{self._path}/_runs/*.json")

    def _versions(self) -> dict[str, str]:
        """Return the current version of each month from the latest manifest."""
        manifest_paths = self._records()
        return (
            filesystem.read_json(self._spark, max(manifest_paths))
            if manifest_paths
            else {}
        )

    def _current_folders(self) -> list[str]:
        return [
            self._folder(month, version) for month, version in self._versions().items()
        ]

    def _folder(self, month: str, version: str) -> str:
        return f"{self._path}/ingest_month={month}/version={version}"
