"""The event topic, backed by Kafka or by Parquet files when no broker is available."""

import json
from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import Literal, Protocol

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    get,
    lit,
    pmod,
    struct,
    timestamp_micros,
    unix_micros,
    zeroifnull,
)

from postflow import filesystem
from postflow.operators.offsets import (
    get_end_offsets,
    is_at_or_after_offsets,
    lookup_partition_offset,
)
from postflow.operators.stretches import Stretches, running_sum
from postflow.schema import RECORD_SCHEMA
from postflow.sources.messages import (
    MAX_BYTES_PER_BATCH,
    read_messages,
    stream_messages,
)
from postflow.sources.tables import create_empty_df

# Where a new subscription starts. A mapping gives the starting offset for each partition;
# unlisted partitions are read from the beginning.
StartingOffsets = Literal["earliest", "latest"] | Mapping[int, int]


class Topic(Protocol):
    """A partitioned log of records with the schema ``RECORD_SCHEMA``."""

    def read(self) -> DataFrame:
        """Read all records that the topic retains."""

    def subscribe(
        self,
        starting_offsets: StartingOffsets = "earliest",
        progress_dir: str | None = None,
    ) -> DataFrame:
        """Return the records as a streaming DataFrame.

        ``starting_offsets`` only applies to the first run with a given ``progress_dir``; later runs
        resume from the checkpoint.
        """

    def publish(self, messages_df: DataFrame) -> None:
        """Append messages to the topic, raising on failure.

        ``messages_df`` has a ``payload``, the producer timestamp ``ingested_at``, and the bigint
        columns ``route`` and ``sequence``. Messages with the same ``route`` go to one partition,
        ordered by ``sequence``. They are unkeyed unless a ``msg_key`` column is present.
        """


@dataclass(frozen=True)
class ParquetTopic:
    """A topic backed by a Parquet file or folder. Supports one producer at a time."""

    spark: SparkSession
    path: str
    name: str = "posts"
    partitions: int = 3
    max_bytes_per_batch: int = MAX_BYTES_PER_BATCH

    def read(self) -> DataFrame:
        if not filesystem.exists(self.spark, self.path):
            return create_empty_df(self.spark, RECORD_SCHEMA)
        return read_messages(self.spark, self.path, RECORD_SCHEMA)

    def subscribe(
        self,
        starting_offsets: StartingOffsets = "earliest",
        progress_dir: str | None = None,
    ) -> DataFrame:
        def resolve_offsets() -> list[tuple[int, int]]:
            if starting_offsets == "earliest":
                return []
            return list(
                (
                    get_end_offsets(self.read())
                    if starting_offsets == "latest"
                    else starting_offsets
                ).items()
            )

        # A file source checkpoints files, not offsets, so persist the starting offsets separately.
        offsets_path = progress_dir and f"{progress_dir}/first-offsets.json"
        offsets = (
            filesystem.read_or_create_json(self.spark, offsets_path, resolve_offsets)
            if offsets_path
            else resolve_offsets()
        )
        records_df = stream_messages(
            self.spark, self.path, RECORD_SCHEMA, self.max_bytes_per_batch
        )
        return records_df.where(is_at_or_after_offsets(dict(offsets)))

    def publish(self, messages_df: DataFrame) -> None:
        routed_df = messages_df.withColumn(
            "src_partition", pmod("route", self.partitions).cast("int")
        )
        sequence_ranges = Stretches.find(routed_df, "src_partition", [col("sequence")])
        next_offset = zeroifnull(lookup_partition_offset(get_end_offsets(self.read())))
        records_df = sequence_ranges.with_running(
            routed_df, number=running_sum(lit(1))
        ).select(
            "ingested_at",
            "src_partition",
            (next_offset + col("number") - 1).alias("src_offset"),
            lit(self.name).alias("topic"),
            _get_message_key(messages_df).alias("msg_key"),
            col("payload").cast("binary"),
        )
        records_df.write.mode("append").parquet(self.path)


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic accessed through the ``spark-sql-kafka`` connector.

    ``options`` are passed to the connector. Set ``minPartitions`` to decode with more tasks than
    the topic has partitions, and ``maxOffsetsPerTrigger`` to limit the batch size.
    """

    spark: SparkSession
    bootstrap_servers: str
    name: str = "posts"
    partitions: int = 3
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    # Spark cannot set a record's timestamp, so the producer timestamp is sent in this header.
    CLOCK_HEADER = "sent-at-micros"

    def read(self) -> DataFrame:
        reader = self.spark.read.format("kafka").options(
            **self.source_options("earliest")
        )
        return self.from_connector(reader.load())

    def subscribe(
        self,
        starting_offsets: StartingOffsets = "earliest",
        progress_dir: str | None = None,
    ) -> DataFrame:
        # The connector persists its starting offsets in the query's checkpoint.
        reader = self.spark.readStream.format("kafka").options(
            **self.source_options(starting_offsets)
        )
        return self.from_connector(reader.load())

    def publish(self, messages_df: DataFrame) -> None:
        writer = self.to_connector(messages_df).write.format("kafka").mode("append")
        writer.options(**self.sink_options()).save()

    def source_options(self, starting_offsets: StartingOffsets) -> dict[str, str]:
        """Return the Kafka source options for reading from ``starting_offsets``."""
        if not isinstance(starting_offsets, str):
            earliest_offsets = dict.fromkeys(range(self.partitions), -2)
            starting_offsets = json.dumps(
                {self.name: earliest_offsets | dict(starting_offsets)}
            )
        return {
            "kafka.bootstrap.servers": self.bootstrap_servers,
            "subscribe": self.name,
            "startingOffsets": starting_offsets,
            "includeHeaders": "true",
            **self.options,
        }

    def sink_options(self) -> dict[str, str]:
        """Return the Kafka sink options. An unacknowledged message fails the job."""
        return {
            "kafka.bootstrap.servers": self.bootstrap_servers,
            "topic": self.name,
            "kafka.acks": "all",
            **self.options,
        }

    def from_connector(self, kafka_df: DataFrame) -> DataFrame:
        """Convert Kafka source rows to ``RECORD_SCHEMA``."""
        timestamp_header = get(
            F.filter("headers", lambda header: header.key == self.CLOCK_HEADER), 0
        )
        sent_at = timestamp_micros(
            timestamp_header["value"].cast("string").try_cast("bigint")
        )
        return kafka_df.select(
            coalesce(sent_at, "timestamp").alias("ingested_at"),
            col("partition").alias("src_partition"),
            col("offset").alias("src_offset"),
            "topic",
            col("key").alias("msg_key"),
            col("value").alias("payload"),
        )

    def to_connector(self, messages_df: DataFrame) -> DataFrame:
        """Convert messages to the Kafka sink schema.

        Tasks run in parallel, so one task must send all of a route's messages to preserve order.
        """
        micros = unix_micros("ingested_at").cast("string").cast("binary")
        timestamp_header = struct(
            lit(self.CLOCK_HEADER).alias("key"), micros.alias("value")
        )
        sorted_df = messages_df.repartition("route").sortWithinPartitions("sequence")
        return sorted_df.select(
            _get_message_key(messages_df).alias("key"),
            pmod("route", self.partitions).cast("int").alias("partition"),
            col("payload").cast("binary").alias("value"),
            array(timestamp_header).alias("headers"),
        )


def _get_message_key(messages_df: DataFrame) -> Column:
    return (col("msg_key") if "msg_key" in messages_df.columns else lit(None)).cast(
        "binary"
    )
