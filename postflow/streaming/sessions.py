"""Incrementally sessionize a stream of cleaned events by profile."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    isnotnull,
    isnull,
    struct,
    unix_micros,
    when,
    zeroifnull,
)

from postflow.functions.periods import time_bucket_index, utc_date
from postflow.operators.joins import lookup_join, salted_join
from postflow.sources.tables import ParquetTable, UpsertTable
from postflow.streaming.view import IncrementalView
from postflow.workspace import cached

_SESSION_MEMBER_KEY = ("poster_name", "opened_at", "unique_id")


class PostingSessions(IncrementalView):
    """Group each profile's events into sessions separated by inactivity longer than ``gap``.

    Spark's ``session_window`` would drop late events, end a session at exactly the gap and put all
    of a profile's events in one task. Instead, events are pre-aggregated into time buckets of size
    ``gap``, which cannot span two sessions, and only buckets and stored sessions are sorted. Their
    number per profile is bounded by the time range, regardless of event volume.

    Counts are updated incrementally. A session's posts are keyed by ``opened_at``, its original
    start time, and each batch inserts only posts that are not stored yet. When sessions merge, the
    one with the most posts keeps its key and the other sessions' posts are copied to it.
    """

    def __init__(
        self, spark: SparkSession, folder: str, gap: timedelta = timedelta(minutes=30)
    ):
        super().__init__(spark, folder)
        self._gap = gap
        member_schema = (
            "poster_name string, opened_at timestamp, unique_id string, opened_on date"
        )
        self._members = ParquetTable(spark, f"{folder}/members", member_schema)
        session_schema = (
            "poster_name string, session_start timestamp, session_end timestamp, "
            "n_events bigint, n_posts bigint, opened_at timestamp"
        )
        upsert_keys = ["poster_name", "session_start"]
        self._sessions = UpsertTable(
            spark, f"{folder}/sessions", session_schema, upsert_keys
        )
        self.tables = (self._members, self._sessions)

    def select(self, stream_df: DataFrame) -> DataFrame:
        time_bucket = time_bucket_index("ingested_at", self._gap).alias("slot")
        with_poster_df = stream_df.where(isnotnull("poster_name"))
        return with_poster_df.select(
            "poster_name", "unique_id", "ingested_at", time_bucket
        )

    def store(self, batch_df: DataFrame, label: str) -> None:
        with cached(batch_df), cached(self._changed_spans(batch_df)) as spans_df:
            new_members_df = self._add_members(batch_df, spans_df, label)
            new_counts_df = new_members_df.groupBy("poster_name", "opened_at").count()
            merged_df = spans_df.groupBy(
                "poster_name", col("kept_as").alias("opened_at")
            ).agg(
                F.min("session_start").alias("session_start"),
                F.max("session_end").alias("session_end"),
                F.sum("n_events").alias("n_events"),
                F.max("n_posts").alias("n_posts"),
            )
            updated_df = merged_df.join(
                new_counts_df, ["poster_name", "opened_at"], "left"
            ).withColumn("n_posts", zeroifnull("n_posts") + zeroifnull("count"))
            # Overwrite sessions merged into an earlier one with a tombstone (null session_end).
            superseded_df = spans_df.where(
                "opened_at IS NOT NULL AND session_start != merged_start"
            )
            tombstones_df = superseded_df.select(*self._sessions.keys)
            self._sessions.append(
                updated_df.unionByName(tombstones_df, allowMissingColumns=True), label
            )

    def read(self) -> DataFrame:
        return self._current().drop("opened_at")

    def _current(self) -> DataFrame:
        return self._sessions.read().where(isnotnull("session_end"))

    def _changed_spans(self, batch_df: DataFrame) -> DataFrame:
        """Return the batch's time buckets and the stored sessions they merge with.

        In each row, ``merged_start`` is the start of the merged session and ``kept_as`` is the
        ``opened_at`` key that session is stored under.
        """
        buckets_df = batch_df.groupBy("poster_name", "slot").agg(
            F.min("ingested_at").alias("session_start"),
            F.max("ingested_at").alias("session_end"),
            count("*").alias("n_events"),
        )
        candidate_sessions_df = (
            self._current()
            .where(
                col("session_end")
                >= batch_df.select(F.min("ingested_at") - self._gap).scalar()
            )
            .join(buckets_df.select("poster_name"), "poster_name", "left_semi")
        )
        poster_window = Window.partitionBy("poster_name").orderBy("session_start")
        previous_end = F.max("session_end").over(
            poster_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        idle_micros = unix_micros("session_start") - unix_micros(previous_end)
        starts_session = idle_micros.isNull() | (
            idle_micros > self._gap // timedelta(microseconds=1)
        )
        merged_window = Window.partitionBy("poster_name", "merged_start")
        largest_session = F.max(struct("n_posts", "opened_at")).over(merged_window)
        return (
            buckets_df.unionByName(candidate_sessions_df, allowMissingColumns=True)
            .withColumn("merged_start", when(starts_session, col("session_start")))
            .withColumn("merged_start", F.max("merged_start").over(poster_window))
            .withColumn(
                "kept_as", coalesce(largest_session["opened_at"], "merged_start")
            )
            .withColumn("changed", count("slot").over(merged_window) > 0)
            .where("changed")
        )

    def _add_members(
        self, batch_df: DataFrame, spans_df: DataFrame, label: str
    ) -> DataFrame:
        """Store and return the posts that are new to their merged session."""
        days = spans_df.select(utc_date("opened_at")).dropna().distinct().collect()
        stored_df = self._members.read().where(
            col("opened_on").isin([day for (day,) in days])
        )

        def assign_sessions(
            posts_df: DataFrame, mapping_df: DataFrame, key: str
        ) -> DataFrame:
            join_keys = ["poster_name", key]
            joined_df = salted_join(
                posts_df,
                mapping_df.select(*join_keys, "kept_as"),
                join_keys,
                spread_by=["unique_id"],
            )
            return joined_df.select("poster_name", "kept_as", "unique_id").toDF(
                *_SESSION_MEMBER_KEY
            )

        incoming_df = assign_sessions(batch_df, spans_df, "slot")
        rekeyed_df = spans_df.where("opened_at != kept_as")
        if not rekeyed_df.isEmpty():
            incoming_df = incoming_df.union(
                assign_sessions(stored_df, rekeyed_df, "opened_at")
            )
        with cached(incoming_df.distinct()) as candidates_df:
            new_members_df = lookup_join(
                candidates_df, stored_df, *_SESSION_MEMBER_KEY
            ).where(isnull("opened_on"))
            with_date_df = new_members_df.withColumn("opened_on", utc_date("opened_at"))
            return self._members.append(
                with_date_df.sortWithinPartitions("opened_on"), label
            )
