"""Streaming traffic metrics: ingestion health and daily reach."""

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, hll_sketch_estimate

from postflow.functions.fields import distinct_sketch
from postflow.functions.periods import hour_start, utc_date
from postflow.operators.decoding import validate_messages
from postflow.sources.tables import UpsertTable
from postflow.streaming.view import AggregateView


class IngestHealth(AggregateView):
    """Hourly request counts by outcome, with an alert if the rejection rate exceeds ``tolerance``.

    Consumes a stream of requests. The state is four counters per hour.
    """

    def __init__(
        self, spark: SparkSession, folder: str, tolerance: Fraction = Fraction(1, 5)
    ):
        super().__init__(spark, folder)
        self._tolerance = tolerance
        schema = (
            "window_start timestamp, n_requests bigint, n_accepted bigint, n_malformed bigint, "
            "n_bad_fields bigint, alert boolean"
        )
        self.table = UpsertTable(spark, f"{folder}/hours", schema, ["window_start"])

    def aggregate(self, stream_df: DataFrame) -> DataFrame:
        reason = col("reason")
        n_requests = col("n_requests")
        n_rejected = n_requests - col("n_accepted")
        numerator, denominator = self._tolerance.as_integer_ratio()
        return (
            validate_messages(stream_df, "body")
            .groupBy(hour_start("received_at").alias("window_start"))
            .agg(
                count("*").alias("n_requests"),
                count_if(reason.isNull()).alias("n_accepted"),
                count_if(reason == "malformed").alias("n_malformed"),
                count_if(reason == "bad_fields").alias("n_bad_fields"),
            )
            .withColumn("alert", n_rejected * denominator > n_requests * numerator)
        )


class DailyReach(AggregateView):
    """Daily event counts, with approximate distinct counts of posts and profiles.

    Consumes a stream of cleaned events. The state is a counter and two fixed-size HyperLogLog
    sketches per day.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        schema = "ingest_date date, n_events bigint, approx_posts bigint, approx_profiles bigint"
        self.table = UpsertTable(spark, f"{folder}/days", schema, ["ingest_date"])

    def aggregate(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.groupBy(utc_date("ingested_at").alias("ingest_date")).agg(
            count("*").alias("n_events"),
            hll_sketch_estimate(distinct_sketch("unique_id")).alias("approx_posts"),
            hll_sketch_estimate(distinct_sketch("poster_name")).alias(
                "approx_profiles"
            ),
        )
