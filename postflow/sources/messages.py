"""Batch and streaming readers for JSON messages stored in Parquet files or directories."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import spark_partition_id

from postflow import filesystem

MAX_BYTES_PER_BATCH = 256 << 30
# Below this file size, parsing in a single task is faster than repartitioning.
MIN_BYTES_TO_SPREAD = 4 << 20


def read_messages(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read all messages, repartitioning if needed to parse them in parallel."""
    return repartition_if_needed(spark.read.schema(schema).parquet(path), path)


def stream_messages(
    spark: SparkSession,
    path: str,
    schema: str,
    max_bytes_per_batch: int = MAX_BYTES_PER_BATCH,
) -> DataFrame:
    """Read messages as a stream, processing any backlog in size-limited micro-batches."""
    # The streaming file source rejects a single file path, but accepts a glob that matches it.
    parent, separator, name = path.rstrip("/").rpartition("/")
    reader = spark.readStream.schema(schema).option(
        "maxBytesPerTrigger", max_bytes_per_batch
    )
    return repartition_if_needed(reader.parquet(f"{parent}{separator}{{{name}}}"), path)


def repartition_if_needed(rows: DataFrame, path: str) -> DataFrame:
    """Repartition a single-file input if it has too few row groups to use most cores.

    Directory inputs are never shuffled. Counting non-empty partitions reads only the file footer.
    """
    spark = rows.sparkSession
    if filesystem.file_size(spark, path) < MIN_BYTES_TO_SPREAD:
        return rows
    partition_ids = (
        spark.read.schema(rows.schema).parquet(path).select(spark_partition_id())
    )
    cores = spark.sparkContext.defaultParallelism
    return (
        rows.repartition(cores)
        if partition_ids.distinct().count() <= cores // 2
        else rows
    )
