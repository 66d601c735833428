"""Base classes for streaming materialized views."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession

from postflow.sources.tables import ParquetTable, UpsertTable
from postflow.streaming.delivery import write_stream_batches
from postflow.streaming.state import get_small_state_settings


class LiveView(ABC):
    """A materialized view updated from a stream, with its tables and checkpoint in ``folder``."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self.progress = f"{folder}/progress"

    @abstractmethod
    def follow(self, stream_df: DataFrame, interval: str | None = None) -> None:
        """Process all available data; with a trigger ``interval``, keep running until stopped."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the current contents of the view."""

    def catch_up(self, stream_df: DataFrame) -> DataFrame:
        """Process all available data and return the updated view."""
        self.follow(stream_df)
        return self.read()


class IncrementalView(LiveView):
    """A view that merges each micro-batch into its own tables, without streaming state.

    Suited to results with one row per post or profile that must include late events, where no
    watermark could ever evict the state.
    """

    tables: tuple[ParquetTable, ...]

    @abstractmethod
    def select(self, stream_df: DataFrame) -> DataFrame:
        """Select the rows and columns of the stream that :meth:`store` needs."""

    @abstractmethod
    def store(self, batch_df: DataFrame, label: str) -> None:
        """Merge one micro-batch idempotently: a retry after any interruption completes it."""

    def follow(self, stream_df: DataFrame, interval: str | None = None) -> None:
        def store_and_compact(batch_df: DataFrame, label: str) -> None:
            self.store(batch_df, label)
            for table in self.tables:
                table.compact()

        write_stream_batches(
            self.select(stream_df), store_and_compact, self.progress, interval
        )


class AggregateView(LiveView):
    """A view that upserts the changed rows of a low-cardinality streaming aggregation."""

    table: UpsertTable

    @abstractmethod
    def aggregate(self, stream_df: DataFrame) -> DataFrame:
        """Aggregate the stream into rows matching the schema of ``table``."""

    def follow(self, stream_df: DataFrame, interval: str | None = None) -> None:
        updates_df = self.aggregate(stream_df)
        settings = get_small_state_settings(self.spark)
        write_stream_batches(
            updates_df, self._store, self.progress, interval, "update", settings
        )

    def read(self) -> DataFrame:
        return self.table.read()

    def _store(self, updates_df: DataFrame, label: str) -> None:
        if self.table.holds(label):
            # Spark commits state as the batch is consumed, so a retry must consume it too.
            updates_df.write.format("noop").mode("append").save()
        else:
            self.table.append(updates_df, label)
        self.table.compact()
