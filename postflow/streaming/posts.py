"""Streaming views of posts. Each consumes a stream of cleaned events."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, isnull, pmod, struct, xxhash64

from postflow.functions.fields import fingerprint
from postflow.functions.periods import period_start
from postflow.operators.joins import lookup_join
from postflow.operators.ranking import latest_per_key
from postflow.schema import (
    CLEANED_COLUMNS,
    CLEANED_SCHEMA,
    ENVELOPE_COLUMNS,
    ENVELOPE_SCHEMA,
    RECORD_KEY,
    SERVING_COLUMNS,
    SERVING_SCHEMA,
)
from postflow.sources.tables import SummaryTable, UpsertTable
from postflow.streaming.delivery import write_stream_to_parquet
from postflow.streaming.state import get_large_state_settings
from postflow.streaming.view import IncrementalView, LiveView
from postflow.workspace import cached


class LatestPosts(IncrementalView):
    """The latest row for each post. An out-of-order event never overwrites a newer one.

    Each batch is resolved against the stored rows at write time, so readers do not need to
    re-aggregate and only scan the columns they select.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        posts_schema = f"{SERVING_SCHEMA}, {ENVELOPE_SCHEMA}"
        counts_schema = "unique_id string, n_events bigint"
        self._posts = UpsertTable(spark, f"{folder}/posts", posts_schema, ["unique_id"])
        # A late event changes only the count, so counts are stored separately from the wide rows.
        stats_schema = f"{counts_schema}, newest struct<{ENVELOPE_SCHEMA}>"
        self._tallies = UpsertTable(
            spark, f"{folder}/tallies", stats_schema, ["unique_id"]
        )
        self.tables = (self._tallies, self._posts)

    def select(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.select(
            *SERVING_COLUMNS,
            *ENVELOPE_COLUMNS,
            struct(*ENVELOPE_COLUMNS).alias("newest"),
        )

    def store(self, batch_df: DataFrame, label: str) -> None:
        stored_stats_df = self._tallies.read().toDF("unique_id", "n_stored", "stored")
        batch_stats_df = batch_df.groupBy("unique_id").agg(
            count("*").alias("n"), F.max("newest").alias("own")
        )
        with cached(batch_df), cached(batch_stats_df):
            merged_stats_df = lookup_join(
                batch_stats_df, stored_stats_df, "unique_id"
            ).selectExpr(
                "unique_id",
                "n + zeroifnull(n_stored) AS n_events",
                "greatest(own, stored) AS newest",
            )
            updated_stats_df = self._tallies.append(merged_stats_df, label)
            latest_df = latest_per_key(batch_df, ["unique_id"])
            self._posts.append(
                latest_df.join(updated_stats_df, ["unique_id", "newest"], "left_semi"),
                label,
            )

    def read(self) -> DataFrame:
        counts_df = self._tallies.read().select("unique_id", "n_events")
        return self._posts.read().join(counts_df, "unique_id")


class ResendFilter(LiveView):
    """An append-only table of events deduplicated by content, with no time limit.

    The state holds a 32-byte fingerprint per distinct event rather than the full content.
    """

    # Salts are part of the checkpointed state, so this must not change for an existing view.
    SALTS = 1024

    def follow(self, stream_df: DataFrame, trigger_interval: str | None = None) -> None:
        # Streaming deduplication has no map-side combine, so a hot key would overload one task.
        # A salted first pass reduces each key to at most SALTS rows.
        salt = pmod(xxhash64(*RECORD_KEY), self.SALTS)
        deduplicated_df = (
            stream_df.withColumns(
                {"content": fingerprint(CLEANED_COLUMNS), "salt": salt}
            )
            .dropDuplicates(["content", "salt"])
            .dropDuplicates(["content"])
            .select(*CLEANED_COLUMNS)
        )
        path = f"{self.folder}/events"
        write_stream_to_parquet(
            deduplicated_df,
            path,
            self.progress,
            trigger_interval,
            settings=get_large_state_settings(self.spark),
        )

    def read(self) -> DataFrame:
        return self.spark.read.schema(CLEANED_SCHEMA).parquet(f"{self.folder}/events")


class CategoryTotals(IncrementalView):
    """Post counts by year and category, adjusted when a newer event moves a post to another group.

    A narrow table tracks each post's current group. For every post it updates, a batch emits +1 for
    the new group and -1 for the previous one, so the totals never need a full recomputation.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        group_schema = "period_start date, category string"
        assignment_type = f"struct<{ENVELOPE_SCHEMA}, {group_schema}>"
        posts_schema = (
            f"unique_id string, place {assignment_type}, former_place {assignment_type}"
        )
        self._posts = UpsertTable(spark, f"{folder}/posts", posts_schema, ["unique_id"])
        totals_schema = f"{group_schema}, n_posts bigint"
        self._totals = SummaryTable(
            spark, f"{folder}/totals", totals_schema, self._merge
        )
        self.tables = (self._posts, self._totals)

    def select(self, stream_df: DataFrame) -> DataFrame:
        year = period_start("ingested_at", "year").alias("period_start")
        return stream_df.select(
            "unique_id", struct(*ENVELOPE_COLUMNS, year, "category").alias("place")
        )

    def store(self, batch_df: DataFrame, label: str) -> None:
        previous_df = self._posts.read().select(
            "unique_id", col("place").alias("former_place")
        )
        is_newer = isnull("former_place") | (col("place") > col("former_place"))
        with cached(
            batch_df.groupBy("unique_id").agg(F.max("place").alias("place"))
        ) as latest_df:
            updates_df = self._posts.append(
                lookup_join(latest_df, previous_df, "unique_id").where(is_newer), label
            )
        deltas_df = updates_df.selectExpr(
            "stack(2, place, 1, former_place, -1) AS (place, n_posts)"
        )
        self._totals.add(
            deltas_df.where(isnotnull("place")).select("place.*", "n_posts"), label
        )

    def read(self) -> DataFrame:
        return self._totals.read()

    @staticmethod
    def _merge(deltas_df: DataFrame) -> DataFrame:
        totals_df = deltas_df.groupBy("period_start", "category").agg(
            F.sum("n_posts").alias("n_posts")
        )
        return totals_df.where(col("n_posts") != 0)
