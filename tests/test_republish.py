"""Tests for resending, repairing and replaying messages. The invalid messages are synthetic."""

import json
from collections import defaultdict

import pytest

from postflow.jobs import ingest, republish
from postflow.plans import loads
from postflow.schema import (
    EVENT_FIELDS,
    RAW_EVENT_SCHEMA,
    RECORD_SCHEMA,
    REQUEST_SCHEMA,
)
from postflow.sources.topics import ParquetTopic
from tests.comparison import assert_same_rows, query_rows, collect_rows, collect_values
from tests.failures import FAILURE_MESSAGE
from tests.samples import (
    make_post_json,
    make_dataframe,
    at_minute,
    make_post,
    raw_event,
    make_record,
    write_rows,
)


class PartiallyFailingTopic(ParquetTopic):
    def publish(self, messages):
        super().publish(messages.where("sequence IN (2, 4)"))
        raise RuntimeError(FAILURE_MESSAGE)


def make_post_json_without(*omitted_fields, **overrides):
    return json.dumps(
        {
            name: value
            for name, value in make_post(**overrides).items()
            if name not in omitted_fields
        }
    )


def test_resend_retry_publishes_only_remaining_requests(spark, tmp_path):
    topic = ParquetTopic(spark, f"{tmp_path}/topic", partitions=1)
    outbox = f"{tmp_path}/outbox"
    write_rows(
        topic.path, [make_record(40, at_minute(5), unique_id="a")], RECORD_SCHEMA
    )
    request_specs = [("a", 0), ("a", -0.01), ("b", 0), ("b", 0), ("b", 1), (None, 0)]
    rows = [
        (i, at_minute(minute), make_post_json(unique_id=post_id))
        for i, (post_id, minute) in enumerate(request_specs)
    ]
    requests = make_dataframe(spark, rows, REQUEST_SCHEMA)
    with pytest.raises(RuntimeError, match=FAILURE_MESSAGE):
        republish.resend_undelivered(
            requests, PartiallyFailingTopic(spark, topic.path, "posts", 1), outbox
        )
    assert (
        collect_rows(republish.undelivered_requests_table(spark, outbox).read())
        == rows[1:5]
    )
    for _ in range(2):
        resent = republish.resend_undelivered(requests, topic, outbox)
        assert collect_values(topic.read(), "src_offset") == [40, 41, 42, 43, 44]
    resent_rows = collect_rows(resent.select("request_id", "src_offset", "n_matches"))
    assert resent_rows == [(1, 43, 1), (2, 41, 3), (3, 44, 3), (4, 42, 1)]


def test_recovery_publishes_repaired_requests_once_and_leaves_others_unchanged(
    spark, tmp_path
):
    cases = [
        (
            make_post_json_without("index", index_id="7", INDEX=9),
            "published",
            ["index"],
            [],
        ),
        (
            make_post_json_without("category", "title", Category="travel"),
            "published",
            ["category", "title"],
            [],
        ),
        (
            make_post_json_without("category", Category="a", CATEGORY="b"),
            "rejected",
            [],
            ["category"],
        ),
        (
            make_post_json(index=None, index_id=7, tag_list=None),
            "rejected",
            ["tag_list"],
            ["index"],
        ),
        (make_post_json(title=["a"], Title="b"), "rejected", [], ["title"]),
        ("{cut", "malformed", [], []),
        (None, "malformed", [], []),
    ]
    topic = ParquetTopic(spark, f"{tmp_path}/topic")
    quarantine = f"{tmp_path}/quarantine"
    rows = [
        (request_id, at_minute(0), case[0]) for request_id, case in enumerate(cases)
    ]
    ingest.quarantine_requests(make_dataframe(spark, rows, REQUEST_SCHEMA), quarantine)
    for start_index in (0, 2):
        report = republish.recover_rejected(spark, quarantine, topic).drop(
            "received_at", "payload"
        )
        assert (
            collect_rows(report)
            == [(request_id, *case[1:]) for request_id, case in enumerate(cases)][
                start_index:
            ]
        )
    published = [
        json.loads(payload) for payload in collect_values(topic.read(), "payload")
    ]
    assert published == [make_post(), make_post(title="No Title Data Available")]
    quarantined = ingest.rejected_requests_table(spark, quarantine).read()
    assert (
        collect_rows(quarantined.select("request_id", "received_at", "body"))
        == rows[2:]
    )


def test_replay_partitions_by_post_and_preserves_event_order(strained_spark, odd_dir):
    rows = collect_rows(loads.archive_keyed_replay(strained_spark, odd_dir))
    expected_sql = f"""
        SELECT unique_id, row_number() OVER own, ingested_at, {", ".join(EVENT_FIELDS)}
        FROM raw_events
        WINDOW own AS (PARTITION BY unique_id ORDER BY ingested_at, src_partition, src_offset)"""
    assert_same_rows(
        [(*row[:3], *row[5:]) for row in rows], query_rows(odd_dir, expected_sql)
    )
    offsets_by_partition = defaultdict(list)
    partition_by_key = {}
    for key, _, _, partition, offset, *_ in rows:
        offsets_by_partition[partition].append(offset)
        assert partition_by_key.setdefault(key, partition) == partition
    assert offsets_by_partition.keys() == {0, 1, 2, 3}
    assert all(
        sorted(offsets) == list(range(len(offsets)))
        for offsets in offsets_by_partition.values()
    )


def test_replay_rejects_non_empty_topic(spark, tmp_path):
    write_rows(tmp_path, [make_record(0)], RECORD_SCHEMA)
    events = make_dataframe(spark, [raw_event(0)], RAW_EVENT_SCHEMA)
    with pytest.raises(ValueError, match="empty topic"):
        republish.replay_keyed(events, ParquetTopic(spark, str(tmp_path)))
