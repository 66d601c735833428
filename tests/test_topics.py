import json

import pytest
from pyspark.sql.functions import col, spark_partition_id

from postflow.schema import ENVELOPE_COLUMNS, RECORD_SCHEMA
from postflow.sources import messages
from postflow.sources.topics import KafkaTopic, ParquetTopic
from postflow.streaming.live_load import capture_decoded
from tests.comparison import get_physical_plan, collect_rows
from tests.samples import make_dataframe, at_minute, make_record, write_rows

MESSAGE_SCHEMA = "payload string, ingested_at timestamp, route bigint, sequence bigint"


def test_offsets_follow_sequence_and_continue_across_publishes(
    strained_spark, tmp_path
):
    topic = ParquetTopic(strained_spark, f"{tmp_path}/topic")
    assert topic.read().count() == 0
    for sequence_numbers in (range(300), range(300, 330)):
        batch = [(str(n), at_minute(0), n - 99, n) for n in reversed(sequence_numbers)]
        topic.publish(make_dataframe(strained_spark, batch, MESSAGE_SCHEMA))
    expected = [
        (at_minute(0), n % 3, n // 3, "posts", None, str(n).encode())
        for n in range(330)
    ]
    assert collect_rows(topic.read()) == sorted(expected)


@pytest.mark.parametrize(
    ("start", "of_the_backlog"),
    [
        ("earliest", [(0, 0), (0, 1), (1, 0)]),
        ("latest", []),
        ({0: 1}, [(0, 1), (1, 0)]),
    ],
)
def test_restart_resumes_from_checkpoint(spark, tmp_path, start, of_the_backlog):
    topic = ParquetTopic(spark, f"{tmp_path}/topic")
    for partition_offsets in ([(0, 0), (0, 1), (1, 0)], [(0, 2), (2, 0)]):
        records = [
            make_record(offset, partition=partition)
            for partition, offset in partition_offsets
        ]
        write_rows(topic.path, records, RECORD_SCHEMA)
        capture_decoded(topic, start, f"{tmp_path}/seen", f"{tmp_path}/progress")
    consumed = spark.read.parquet(f"{tmp_path}/seen").select(
        "src_partition", "src_offset"
    )
    assert collect_rows(consumed) == sorted([*of_the_backlog, (0, 2), (2, 0)])


def test_only_unsplittable_file_is_repartitioned(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(messages, "MIN_BYTES_TO_SPREAD", 1)
    write_rows(tmp_path, [make_record(offset) for offset in range(20)], RECORD_SCHEMA)
    (file,) = tmp_path.iterdir()
    has_idle_cores = spark.sparkContext.defaultParallelism > 1
    for path, is_shuffled in ((file, has_idle_cores), (tmp_path, False)):
        records = ParquetTopic(spark, str(path)).read()
        assert ("Exchange" in get_physical_plan(records), records.count()) == (
            is_shuffled,
            20,
        )


def test_kafka_options_set_starting_offsets_and_acks(spark):
    topic = KafkaTopic(spark, "kafka.example.com:9092", options={"minPartitions": "60"})
    source_options = topic.source_options("latest")
    assert (source_options["subscribe"], source_options["startingOffsets"]) == (
        "posts",
        "latest",
    )
    assert source_options["minPartitions"] == "60"
    offsets = json.loads(topic.source_options({1: 17})["startingOffsets"])
    assert offsets == {"posts": {"0": -2, "1": 17, "2": -2}}
    assert topic.sink_options()["kafka.acks"] == "all"


def test_kafka_connector_round_trip_preserves_producer_timestamp(spark):
    topic = KafkaTopic(spark, "kafka.example.com:9092")
    (sent,) = topic.to_connector(
        make_dataframe(spark, [("{}", at_minute(1), 5, 0)], MESSAGE_SCHEMA)
    ).collect()
    broker_record = sent.asDict(recursive=True) | {
        "topic": "posts",
        "timestamp": at_minute(9),
    }
    schema = (
        "key binary, value binary, topic string, partition int, offset bigint, "
        "timestamp timestamp, headers array<struct<key string, value binary>>"
    )
    delivered = [
        broker_record | {"offset": 0},
        broker_record | {"offset": 1, "headers": None},
    ]
    records = topic.from_connector(make_dataframe(spark, delivered, schema))
    assert records.dtypes == make_dataframe(spark, [], RECORD_SCHEMA).dtypes
    expected = [(at_minute(1), 2, 0, b"{}"), (at_minute(9), 2, 1, b"{}")]
    assert collect_rows(records.select(*ENVELOPE_COLUMNS, "payload")) == expected


def test_kafka_messages_with_same_route_are_sent_in_order_by_one_task(spark):
    batch = make_dataframe(
        spark, [(str(n), at_minute(0), n % 2, -n) for n in range(40)], MESSAGE_SCHEMA
    )
    keyed = batch.repartition(5).withColumn("msg_key", col("route").cast("string"))
    sent = KafkaTopic(spark, "kafka.example.com:9092").to_connector(keyed)
    rows = [
        row
        for row in sent.withColumn("task", spark_partition_id()).collect()
        if row.key == b"1"
    ]
    assert [int(row.value) for row in rows] == list(range(39, 0, -2))
    assert len({row.task for row in rows}) == 1
