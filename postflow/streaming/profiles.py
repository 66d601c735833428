"""Streaming views of profiles. Each consumes a stream of cleaned events."""

from datetime import timedelta
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    floor,
    isnotnull,
    isnull,
    lit,
    timestamp_seconds,
    unix_seconds,
    window,
)

from postflow.analytics.profiles import popularity_aggregates, popularity_order
from postflow.functions.fields import latest_non_null
from postflow.operators.joins import lookup_join
from postflow.operators.ranking import top_k
from postflow.schema import ENVELOPE_COLUMNS, ENVELOPE_SCHEMA
from postflow.sources.tables import ParquetTable, SummaryTable, UpsertTable
from postflow.streaming.delivery import write_stream_to_parquet
from postflow.streaming.state import get_large_state_settings
from postflow.streaming.view import IncrementalView, LiveView
from postflow.workspace import cached

HOUR = timedelta(hours=1)
# Maximum number of time ranges used to cover a batch's timestamps in scan filters.
MAX_TIME_RANGES = 32

_WINDOW_SCHEMA = "window_start timestamp, window_end timestamp"
_SCORE_SCHEMA = "poster_name string, n_events bigint, max_followers bigint"
POPULARITY_SCHEMA = f"{_WINDOW_SCHEMA}, {_SCORE_SCHEMA}"


def windowed_popularity(
    events_df: DataFrame, length: timedelta = HOUR, slide: timedelta | None = None
) -> DataFrame:
    """Compute each profile's event count and max follower count per tumbling or sliding window."""
    return (
        events_df.where(isnotnull("poster_name"))
        .groupBy(_window("ingested_at", length, slide or length), "poster_name")
        .agg(*popularity_aggregates())
        .select(*_window_bounds(), "poster_name", "n_events", "max_followers")
    )


class ProfilePopularity(IncrementalView):
    """Real-time event and follower counts per profile and window, including all late events."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        length: timedelta = HOUR,
        slide: timedelta | None = None,
    ):
        super().__init__(spark, folder)
        self._length, self._slide = length, slide
        self._windows = SummaryTable(
            spark, f"{folder}/windows", POPULARITY_SCHEMA, _merge_partial_aggregates
        )
        self.tables = (self._windows,)

    def select(self, stream_df: DataFrame) -> DataFrame:
        return _select_profile_events(stream_df)

    def store(self, batch_df: DataFrame, label: str) -> None:
        self._windows.append(
            windowed_popularity(batch_df, self._length, self._slide), label
        )

    def read(self) -> DataFrame:
        return self._windows.read()


class ClosedProfileWindows(LiveView):
    """Profile popularity that is emitted once per window and never updated.

    A window closes when an event arrives that is ``watermark_delay`` past its end. Its state is
    then evicted, and late events for it are dropped.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        length: timedelta = HOUR,
        watermark_delay: timedelta = timedelta(minutes=10),
    ):
        super().__init__(spark, folder)
        self._length = length
        self._allowance = watermark_delay
        self._path = f"{folder}/windows"

    def follow(self, stream_df: DataFrame, trigger_interval: str | None = None) -> None:
        events_df = _select_profile_events(stream_df).withWatermark(
            "ingested_at", _format_interval(self._allowance)
        )
        windows_df = windowed_popularity(events_df, self._length)
        settings = get_large_state_settings(self.spark, short_runs=not trigger_interval)
        write_stream_to_parquet(
            windows_df, self._path, self.progress, trigger_interval, settings=settings
        )

    def read(self) -> DataFrame:
        return self.spark.read.schema(POPULARITY_SCHEMA).parquet(self._path)


class TopProfiles(IncrementalView):
    """The top ``k`` profiles to recommend in each sliding window.

    Scores never decrease, so the only candidates for a window are its stored top ``k`` and the
    profiles in the batch. Events are counted once per slide-sized pane, and panes are rolled up into
    windows. A late event recomputes its own windows, not those between it and the rest of its batch.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        k: int = 5,
        length: timedelta = HOUR,
        slide: timedelta = timedelta(minutes=15),
    ):
        if length % slide:
            raise ValueError("the length of a window must be a multiple of its slide")
        super().__init__(spark, folder)
        self._k = k
        self._length = length
        self._slide = slide
        self._steps = SummaryTable(
            spark, f"{folder}/steps", POPULARITY_SCHEMA, _merge_partial_aggregates
        )
        schema = f"{_WINDOW_SCHEMA}, rank int, {_SCORE_SCHEMA}"
        self._lists = UpsertTable(
            spark, f"{folder}/lists", schema, ["window_start", "rank"]
        )
        self.tables = (self._steps, self._lists)

    def select(self, stream_df: DataFrame) -> DataFrame:
        return _select_profile_events(stream_df)

    def store(self, batch_df: DataFrame, label: str) -> None:
        batch_panes_df = self._steps.append(
            windowed_popularity(batch_df, self._slide), label
        )
        ranges = _compute_time_ranges(batch_panes_df, gap=self._length)
        if not ranges:
            return
        overlap = self._length - self._slide
        is_affected = _starts_within(ranges, before=overlap, after=timedelta(0))

        panes_df = self._steps.read().where(
            _starts_within(ranges, before=overlap, after=overlap)
        )
        candidates_df = _merge_partial_aggregates(
            panes_df.join(
                batch_panes_df.select("poster_name"), "poster_name", "left_semi"
            )
            .withColumn("window", _window("window_start", self._length, self._slide))
            .select(*_window_bounds(), "poster_name", "n_events", "max_followers")
        )
        scores_df = (
            candidates_df.unionByName(self._lists.read().drop("rank"))
            .where(is_affected)
            .groupBy("window_start", "window_end", "poster_name")
            .agg(
                F.max("n_events").alias("n_events"),
                F.max("max_followers").alias("max_followers"),
            )
        )
        self._lists.append(
            top_k(scores_df, ["window_start"], popularity_order(), self._k), label
        )

    def read(self) -> DataFrame:
        return self._lists.read()


class ProfileGains(IncrementalView):
    """Live profiles joined with their archived history to find new profiles and follower gains.

    ``history`` holds cleaned events. It is aggregated to one stored row per profile on the first
    run and is not read again.
    """

    def __init__(self, spark: SparkSession, folder: str, history: DataFrame):
        super().__init__(spark, folder)
        self._history = history
        archived_schema = (
            "poster_name string, is_known boolean, archived_followers bigint"
        )
        latest_field = f"latest struct<{ENVELOPE_SCHEMA}, follower_count bigint>"
        live_schema = (
            f"{archived_schema}, n_events bigint, last_seen timestamp, {latest_field}"
        )
        self._archived = ParquetTable(spark, f"{folder}/archived", archived_schema)
        self._profiles = SummaryTable(
            spark, f"{folder}/profiles", live_schema, self._merge
        )
        self.tables = (self._profiles,)

    def select(self, stream_df: DataFrame) -> DataFrame:
        return _select_profile_events(stream_df)

    def store(self, batch_df: DataFrame, label: str) -> None:
        history_df = self._history.groupBy("poster_name").agg(
            lit(True).alias("is_known"),
            latest_non_null("follower_count")["follower_count"].alias(
                "archived_followers"
            ),
        )
        archived_df = self._archived.append(history_df, "history")
        batch_stats_df = batch_df.groupBy("poster_name").agg(
            count("*").alias("n_events"),
            F.max("ingested_at").alias("last_seen"),
            latest_non_null("follower_count").alias("latest"),
        )
        with cached(batch_stats_df):
            self._profiles.append(
                lookup_join(batch_stats_df, archived_df, "poster_name"), label
            )

    def read(self) -> DataFrame:
        followers = col("latest.follower_count")
        return self._profiles.read().select(
            "poster_name",
            "n_events",
            "last_seen",
            isnull("is_known").alias("is_new"),
            followers.alias("followers"),
            "archived_followers",
            (followers - col("archived_followers")).alias("gain"),
        )

    @staticmethod
    def _merge(partials: DataFrame) -> DataFrame:
        max_agg_columns = ("is_known", "archived_followers", "last_seen", "latest")
        return partials.groupBy("poster_name").agg(
            F.sum("n_events").alias("n_events"),
            *(F.max(name).alias(name) for name in max_agg_columns),
        )


def _select_profile_events(events_df: DataFrame) -> DataFrame:
    profile_events_df = events_df.where(isnotnull("poster_name"))
    return profile_events_df.select("poster_name", "follower_count", *ENVELOPE_COLUMNS)


def _merge_partial_aggregates(partials: DataFrame) -> DataFrame:
    return partials.groupBy("window_start", "window_end", "poster_name").agg(
        F.sum("n_events").alias("n_events"),
        F.max("max_followers").alias("max_followers"),
    )


def _compute_time_ranges(
    windows_df: DataFrame, gap: timedelta
) -> list[tuple[int, int]]:
    """Return a few epoch-second ranges, more than ``gap`` apart, covering every ``window_start``."""
    start_seconds = unix_seconds("window_start")
    gap_seconds = gap.total_seconds()
    bounds = F.min(start_seconds), F.max(start_seconds)
    min_start, max_start = windows_df.agg(*bounds).first()
    if min_start is None:
        return []
    if max_start - min_start <= gap_seconds:
        return [(min_start, max_start)]
    bucket = floor(
        (start_seconds - min_start) * MAX_TIME_RANGES / (max_start - min_start + 1)
    )
    ranges = []
    for _, start, end in sorted(windows_df.groupBy(bucket).agg(*bounds).collect()):
        if ranges and start - ranges[-1][1] <= gap_seconds:
            start, _ = ranges.pop()
        ranges.append((start, end))
    return ranges


def _starts_within(
    ranges: list[tuple[int, int]], before: timedelta, after: timedelta
) -> Column:
    def is_in_padded_range(start: int, end: int) -> Column:
        start_ts = timestamp_seconds(lit(start))
        end_ts = timestamp_seconds(lit(end))
        return col("window_start").between(start_ts - before, end_ts + after)

    return reduce(or_, (is_in_padded_range(start, end) for start, end in ranges))


def _window(column: str, length: timedelta, slide: timedelta) -> Column:
    return window(column, _format_interval(length), _format_interval(slide))


def _window_bounds() -> list[Column]:
    return [
        col("window.start").alias("window_start"),
        col("window.end").alias("window_end"),
    ]


def _format_interval(duration: timedelta) -> str:
    return f"{int(duration.total_seconds())} seconds"
