"""Incrementally reconcile accepted requests with the records published to the topic."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, isnull, lit, unix_micros, when, xxhash64

from postflow.functions.periods import time_bucket_index
from postflow.operators.decoding import decode_usable_events, validate_messages
from postflow.operators.joins import salted_join
from postflow.operators.stretches import Stretches, running_min, running_sum
from postflow.schema import RECORD_KEY, REQUEST_SCHEMA
from postflow.sources.tables import ParquetTable, UpsertTable
from postflow.streaming.view import IncrementalView
from postflow.workspace import cached

# Maximum delay between a request and its record appearing on the topic.
DELIVERY_TIMEOUT = timedelta(minutes=5)


def union_requests_and_records(
    requests_df: DataFrame, records_df: DataFrame
) -> DataFrame:
    """Union valid requests and usable records as input for :class:`RequestDelivery`."""
    accepted_df = validate_messages(requests_df, "body").where(isnull("reason"))
    requested_df = accepted_df.selectExpr(
        "unique_id",
        "received_at AS seen_at",
        "true AS is_request",
        "request_id AS id",
        "body",
    )
    published_df = decode_usable_events(records_df).select(
        "unique_id",
        col("ingested_at").alias("seen_at"),
        lit(False).alias("is_request"),
        xxhash64(*RECORD_KEY).alias("id"),
    )
    return requested_df.unionByName(published_df, allowMissingColumns=True)


def match_requests(
    events_df: DataFrame, timeout: timedelta = DELIVERY_TIMEOUT
) -> DataFrame:
    """Match each request to the records of the same post published up to ``timeout`` later.

    For a frequently re-sent post, a range join would pair every request with every nearby record.
    Instead, compute a running record count per post in reverse time order. A request's match count
    is the difference between the running counts at its own timestamp and at its deadline.
    """
    deadline, record, request = -1, 0, 1
    markers = when(col("is_request"), lit([deadline, request])).otherwise(lit([record]))
    marker = col("mark")
    offset_micros = when(
        marker == deadline, timeout // timedelta(microseconds=1)
    ).otherwise(0)
    timeline_df = events_df.select(
        "unique_id", "seen_at", "id", explode(markers).alias("mark")
    )
    reverse_time_order = [-(unix_micros("seen_at") + offset_micros), marker, col("id")]
    cumulative_df = Stretches.find(
        timeline_df, "unique_id", reverse_time_order
    ).with_running(
        timeline_df,
        n_later=running_sum((marker == record).cast("int")),
        next_record=running_min(when(marker == record, col("seen_at"))),
    )
    delivered = col("n_matches") > 0
    return (
        cumulative_df.where(marker != record)
        .withColumnsRenamed({"id": "request_id", "seen_at": "received_at"})
        .groupBy("request_id", "unique_id", "received_at")
        .agg(
            F.sum(marker * col("n_later")).alias("n_matches"),
            F.min("next_record").alias("next"),
        )
        .withColumns(
            {"published_at": when(delivered, col("next")), "delivered": delivered}
        )
        .drop("next")
    )


class RequestDelivery(IncrementalView):
    """Detect events that were acknowledged but never published.

    Consumes the output of :func:`union_requests_and_records`. Either side may arrive arbitrarily
    late, which a watermarked stream-stream join would not allow.
    """

    def __init__(
        self, spark: SparkSession, folder: str, timeout: timedelta = DELIVERY_TIMEOUT
    ):
        super().__init__(spark, folder)
        self._patience = timeout
        event_schema = "unique_id string, seen_at timestamp, is_request boolean, id bigint, slot bigint"
        outcome_schema = (
            "request_id bigint, unique_id string, received_at timestamp, n_matches bigint, "
            "published_at timestamp, delivered boolean"
        )
        self._seen = ParquetTable(spark, f"{folder}/sightings", event_schema)
        self._outcomes = UpsertTable(
            spark, f"{folder}/outcomes", outcome_schema, ["request_id"]
        )
        self._unmatched = ParquetTable(spark, f"{folder}/unmatched", REQUEST_SCHEMA)
        self.tables = (self._seen, self._outcomes, self._unmatched)

    def select(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.withColumn(
            "slot", time_bucket_index("seen_at", self._patience)
        )

    def store(self, batch_df: DataFrame, label: str) -> None:
        with cached(batch_df):
            is_first_batch = self._seen.is_new()
            new_events_df = self._seen.append(batch_df, label)
            affected_df = (
                new_events_df if is_first_batch else self._around(new_events_df)
            )
            outcomes_df = self._outcomes.append(
                match_requests(affected_df, self._patience), label
            )
            requests_df = batch_df.where("is_request").selectExpr(
                "id AS request_id", "seen_at AS received_at", "body"
            )
            self._unmatched.append(
                _get_undelivered_requests(requests_df, outcomes_df), label
            )

    def read(self) -> DataFrame:
        return self._outcomes.read()

    def undelivered(self) -> DataFrame:
        """Return the requests that are still unmatched, with their bodies, for re-ingestion."""
        return _get_undelivered_requests(self._unmatched.read(), self.read())

    def _around(self, new_events_df: DataFrame) -> DataFrame:
        """Return the requests that the new events may affect, and their candidate records.

        The time bucket size equals the timeout, so a request's matches fall in its own bucket or
        the next one.
        """
        min_bucket, max_bucket = new_events_df.agg(
            F.min("slot") - 1, F.max("slot") + 1
        ).first()
        stack_args = (
            "true, slot - 1, true, slot, false, slot - 1, false, slot, false, slot + 1"
        )
        keys_df = new_events_df.selectExpr(
            "unique_id", f"stack(5, {stack_args}) AS (is_request, slot)"
        ).distinct()
        recent_df = self._seen.read().where(col("slot").between(min_bucket, max_bucket))
        return salted_join(
            recent_df, keys_df, keys_df.columns, spread_by=["id"], how="left_semi"
        )


def _get_undelivered_requests(
    requests_df: DataFrame, outcomes_df: DataFrame
) -> DataFrame:
    return requests_df.join(
        outcomes_df.where("NOT delivered"), "request_id", "left_semi"
    )
