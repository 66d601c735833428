"""End-to-end pipeline from requests, through the topic, to the live and batch tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, when

from postflow.jobs.archive import read_archived_records, drain_records
from postflow.jobs.ingest import ingest_requests
from postflow.jobs.serving import rebuild_serving
from postflow.operators.decoding import decode_usable_events
from postflow.schema import SERVING_SCHEMA
from postflow.sources.tables import ParquetTable, Table
from postflow.sources.topics import ParquetTopic, Topic
from postflow.streaming.live_load import LIVE_SCHEMA, load_live_table


class LambdaPipeline:
    """Connects ingestion, the live path and the batch path to a single topic.

    Each path has its own checkpoint, so they can stop and resume independently. By default, the
    topic and tables are stored as Parquet under ``base_path``.
    """

    def __init__(
        self,
        spark: SparkSession,
        base_path: str,
        topic: Topic | None = None,
        live_table: Table | None = None,
        batch_table: Table | None = None,
    ):
        self._spark = spark
        self._rejected = f"{base_path}/rejected"
        self._live = live_path = f"{base_path}/live"
        self._batch = batch_path = f"{base_path}/batch"
        self.topic = topic or ParquetTopic(spark, f"{base_path}/topic")
        self.live_table = live_table or ParquetTable(
            spark, f"{live_path}/table", LIVE_SCHEMA
        )
        self.batch_table = batch_table or ParquetTable(
            spark, f"{batch_path}/table", SERVING_SCHEMA
        )

    def ingest(self, requests: DataFrame) -> None:
        """Publish valid requests and quarantine rejected ones."""
        ingest_requests(requests, self.topic, self._rejected)

    def run_live_path(self) -> None:
        """Append the pending events to the live table."""
        checkpoint_path = f"{self._live}/progress"
        quarantine_path = f"{self._live}/unusable"
        load_live_table(
            self.topic, "earliest", self.live_table, checkpoint_path, quarantine_path
        )

    def run_batch_path(self) -> None:
        """Archive the pending records, then rebuild the batch table from the archive."""
        archive_path = f"{self._batch}/archive"
        drain_records(self.topic, archive_path, f"{self._batch}/progress")
        rebuild_serving(
            decode_usable_events(read_archived_records(self._spark, archive_path)),
            self.batch_table,
        )

    def compare_by_category(self) -> DataFrame:
        """Return each table's row count and maximum follower count per category."""
        is_live = col("is_live")
        follower_count = col("follower_count")
        df = self.live_table.read().select(
            "category", follower_count, lit(True).alias("is_live")
        )
        df = df.union(
            self.batch_table.read().select("category", follower_count, lit(False))
        )
        return df.groupBy("category").agg(
            count_if(is_live).alias("n_live_events"),
            count_if(~is_live).alias("n_batch_posts"),
            F.max(when(is_live, follower_count)).alias("live_max_followers"),
            F.max(when(~is_live, follower_count)).alias("batch_max_followers"),
        )
