"""Daily job: drain the topic into the archive or document store, then rebuild the serving table."""

from pyspark.sql import DataFrame, SparkSession

from postflow.jobs.archive import DocumentStore
from postflow.jobs.serving import load_documents, rebuild_serving
from postflow.operators.offsets import exclude_stored_records
from postflow.schema import RAW_EVENT_SCHEMA
from postflow.sources.tables import ParquetTable, Table
from postflow.sources.topics import Topic
from postflow.streaming.delivery import write_usable_events


class EventArchive:
    """An append-only archive of decoded, uncleaned events.

    ``initial`` holds the base events, which are never copied or modified. Events drained from the
    topic are written to ``path``.
    """

    def __init__(
        self, spark: SparkSession, path: str, initial: DataFrame | None = None
    ):
        self._initial = initial
        self._drained = ParquetTable(spark, path, RAW_EVENT_SCHEMA)

    def read(self) -> DataFrame:
        """Return all archived events."""
        drained_events = self._drained.read()
        return (
            drained_events
            if self._initial is None
            else self._initial.unionByName(drained_events)
        )

    def drain(self, topic: Topic, checkpoint_path: str, quarantine_path: str) -> None:
        """Append pending usable records whose partition and offset are not archived, then stop."""

        def append_batch(events: DataFrame, batch_label: str) -> None:
            self._drained.append(
                exclude_stored_records(events, self.read()), batch_label
            )
            self._drained.compact()

        write_usable_events(
            topic.subscribe("earliest", checkpoint_path),
            append_batch,
            quarantine_path,
            checkpoint_path,
        )


def drain_and_refresh(
    topic: Topic,
    archive: EventArchive,
    serving_table: Table,
    checkpoint_path: str,
    quarantine_path: str,
    follower_rule: str = "exact",
) -> None:
    """Drain the topic and, on success, rebuild the serving table. Rerun if either step fails."""
    archive.drain(topic, checkpoint_path, quarantine_path)
    rebuild_serving(archive.read(), serving_table, follower_rule)


def drain_and_refresh_documents(
    topic: Topic,
    store: DocumentStore,
    serving_table: Table,
    checkpoint_path: str,
    quarantine_path: str,
    follower_rule: str = "exact",
) -> None:
    """Upsert pending events into the store and, on success, fully reload the serving table from it.

    Unusable input is written to ``records`` and ``documents`` under ``quarantine_path``. Rerun if
    either step fails.
    """
    store.upsert_from(topic, checkpoint_path, f"{quarantine_path}/records")
    load_documents(
        store.read(), serving_table, f"{quarantine_path}/documents", follower_rule
    )
