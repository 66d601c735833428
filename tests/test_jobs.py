"""Tests for job quarantining and recovery. The malformed messages are synthetic."""

import json
import os
from datetime import UTC, date, datetime

import pytest

from postflow.jobs import archive, ingest, serving
from postflow.jobs.backfill import CleanedHistory
from postflow.jobs.both_paths import LambdaPipeline
from postflow.jobs.daily import (
    EventArchive,
    drain_and_refresh,
    drain_and_refresh_documents,
)
from postflow.operators.cleaning import clean_events
from postflow.plans.database import get_work_database
from postflow.plans.inputs import InputTables
from postflow.schema import (
    DOCUMENT_SCHEMA,
    EVENT_SCHEMA,
    RAW_EVENT_SCHEMA,
    RECORD_SCHEMA,
    REQUEST_SCHEMA,
    SERVING_COLUMNS,
    SERVING_SCHEMA,
)
from postflow.sources.documents import read_documents, write_bundles
from postflow.sources.relational import RelationalRecordTable
from postflow.sources.tables import ParquetTable
from postflow.sources.topics import ParquetTopic
from postflow.streaming.delivery import get_quarantine_table
from postflow.streaming.live_load import LIVE_SCHEMA, load_live_table
from tests.comparison import collect_rows, collect_values
from tests.failures import (
    FAILURE_MESSAGE,
    inject_task_failure,
    remove_last_batch_commit,
    fail_after_append,
)
from tests.samples import (
    make_post_json,
    make_dataframe,
    at_minute,
    make_post,
    raw_event,
    make_record,
    write_rows,
)


@pytest.fixture
def topic(spark, tmp_path):
    return ParquetTopic(spark, f"{tmp_path}/topic")


@pytest.fixture
def table(spark, tmp_path):
    return ParquetTable(spark, f"{tmp_path}/serving", SERVING_SCHEMA)


@pytest.fixture
def progress(tmp_path):
    return f"{tmp_path}/progress"


@pytest.fixture
def quarantine(tmp_path):
    return f"{tmp_path}/quarantine"


def append_records(topic, *records):
    write_rows(topic.path, records, RECORD_SCHEMA)


def read_published_payloads(topic):
    return [
        json.loads(payload.decode("ascii"))
        for payload in collect_values(topic.read(), "payload")
    ]


def test_every_streamed_request_is_published_or_rejected(
    spark, tmp_path, topic, progress, quarantine
):
    stream = InputTables(spark, str(tmp_path)).request_stream()
    bodies = [
        make_post_json(index="7", extra=1),
        "{cut",
        make_post_json(),
        make_post_json(title=None),
    ]
    requests = [
        (request_id, at_minute(request_id), body)
        for request_id, body in enumerate(bodies)
    ]
    for batch in (requests[:2], requests[2:]):
        write_rows(tmp_path / "post_requests.parquet", batch, REQUEST_SCHEMA)
        ingest.ingest_request_stream(stream, topic, quarantine, progress)
    assert read_published_payloads(topic) == [make_post(), make_post()]
    assert collect_rows(ingest.rejected_requests_table(spark, quarantine).read()) == [
        (1, at_minute(1), "malformed", [], "{cut"),
        (3, at_minute(3), "bad_fields", ["title"], bodies[3]),
    ]


def test_publish_failure_fails_job(spark, tmp_path, quarantine):
    (tmp_path / "file").write_text("not a folder")
    requests = make_dataframe(
        spark, [(1, at_minute(0), make_post_json())], REQUEST_SCHEMA
    )
    with pytest.raises(Exception, match="(?i)directory|mkdirs"):
        ingest.ingest_requests(
            requests, ParquetTopic(spark, f"{tmp_path}/file/topic"), quarantine
        )


def test_every_source_row_is_published_or_rejected(spark, odd_rows, topic, quarantine):
    rows = odd_rows["source_posts"]
    ingest.publish_source_rows(
        make_dataframe(spark, rows, EVENT_SCHEMA), topic, quarantine
    )
    null_fields = [
        [name for name, value in row.items() if value is None] for row in rows
    ]
    valid_rows = [row for row, names in zip(rows, null_fields) if not names]
    assert sorted(map(json.dumps, read_published_payloads(topic))) == sorted(
        map(json.dumps, valid_rows)
    )
    rejected_df = ingest.rejected_rows_table(spark, quarantine).read()
    assert collect_values(rejected_df, "null_fields") == sorted(
        filter(None, null_fields)
    )


def test_drain_resumes_without_data_loss_or_duplicates(
    spark, tmp_path, topic, progress
):
    archive_dir = tmp_path / "records"
    payloads = [make_post_json().encode(), None, b"\xff\x00"]
    for offset, payload in enumerate(payloads):
        append_records(
            topic, make_record(offset, at_minute(-1000 * offset)) | {"payload": payload}
        )
        archive.drain_records(topic, str(archive_dir), progress)
    remove_last_batch_commit(progress)
    archive.drain_records(topic, str(archive_dir), progress)
    archived_df = archive.read_archived_records(spark, str(archive_dir))
    assert collect_rows(archived_df.select("src_offset", "payload")) == list(
        enumerate(payloads)
    )
    partitions = sorted(path.name for path in archive_dir.glob("ingest_date=*"))
    assert partitions == ["ingest_date=2023-12-31", "ingest_date=2024-01-01"]


def test_upsert_replaces_document_with_latest_record(
    spark, tmp_path, topic, progress, quarantine
):
    initial_rows = [
        (f"events/event-{post_id}.json", at_minute(99), "old") for post_id in "ab"
    ]
    documents = make_dataframe(spark, initial_rows, DOCUMENT_SCHEMA)
    store = archive.DocumentStore(spark, f"{tmp_path}/store", documents)
    append_records(
        topic,
        make_record(0, at_minute(5), unique_id="a"),
        make_record(1, unique_id=None),
    )
    store.upsert_from(topic, progress, quarantine)
    remove_last_batch_commit(progress)
    append_records(
        topic,
        make_record(2, at_minute(1), unique_id="a", title="late"),
        make_record(3, unique_id="c"),
    )
    store.upsert_from(topic, progress, quarantine)
    expected = [
        ("events/event-a.json", "replaced", make_post_json(unique_id="a")),
        ("events/event-b.json", "kept", "old"),
        ("events/event-c.json", "inserted", make_post_json(unique_id="c")),
    ]
    assert collect_rows(store.read().select("object_key", "action", "body")) == expected
    assert collect_values(get_quarantine_table(spark, quarantine).read(), "status") == [
        "no_id"
    ]

    store.upsert_from(topic, f"{tmp_path}/replay", f"{tmp_path}/replay-quarantine")
    assert collect_rows(store.read().select("object_key", "action", "body")) == expected


def test_batch_load_overwrites_table_from_document_folder(
    spark, tmp_path, table, quarantine
):
    files = {
        "events/event-a.json": json.dumps(
            make_post(unique_id="a", follower_count="1.5k"), indent=4
        ),
        "events/event-b.json": '{\n  "unique_id": "b",\n  "follower_count": "532"\n}\n',
        "events/cut +1%.json": '{\n  "unique_id": "c",',
        "no-id.json": "{}",
    }
    (tmp_path / "store" / "events").mkdir(parents=True)
    for key, body in files.items():
        (tmp_path / "store" / key).write_text(body, encoding="utf-8")
    for rule, expected_followers in (("exact", [1500, 532]), ("legacy", [1, None])):
        serving.load_document_folder(
            spark, f"{tmp_path}/store", table, quarantine, rule
        )
        loaded_df = table.read().select("unique_id", "follower_count")
        assert collect_rows(loaded_df) == list(zip("ab", expected_followers))
    rejected_df = (
        serving.rejected_documents_table(spark, quarantine)
        .read()
        .select("object_key", "status")
    )
    assert collect_rows(rejected_df) == [
        ("events/cut +1%.json", "malformed"),
        ("no-id.json", "no_id"),
    ]


@pytest.mark.parametrize("layout", ["files", "bundles"])
def test_every_document_is_loaded_or_quarantined_unchanged(
    spark, tmp_path, table, quarantine, layout
):
    valid_ids_by_key = {
        "a.json": "a",
        "_copy.json": "b",
        ".old/c.json": "c",
        "_d=1.json": "d",
    }
    malformed_files = {
        "deep/er/empty {1}.json": b"",
        "_empty.json": b"",
        "two.json": b'{"unique_id":"x"}\x1e{"unique_id":"y"}' * 5,
        "line\nbreak.json": b"{\r\n\xff\xe6\n",
    }
    valid_files = {
        key: json.dumps(make_post(unique_id=post_id), indent=4).encode()
        for key, post_id in valid_ids_by_key.items()
    }
    source_dir = tmp_path / "files"
    for key, body in (valid_files | malformed_files | {"_SUCCESS": b""}).items():
        (source_dir / key).parent.mkdir(parents=True, exist_ok=True)
        (source_dir / key).write_bytes(body)
        os.utime(source_dir / key, (at_minute(len(key)).timestamp(),) * 2)
    if layout == "bundles":
        write_bundles(
            read_documents(spark, str(source_dir)).coalesce(1), f"{tmp_path}/bundles"
        )
    serving.load_document_folder(
        spark, f"{tmp_path}/{layout}", table, quarantine, layout=layout
    )
    assert collect_values(table.read(), "unique_id") == list("abcd")
    rejected_df = serving.rejected_documents_table(spark, quarantine).read()
    rejected_rows = collect_rows(
        rejected_df.selectExpr("object_key", "modified_at", "binary(body)")
    )
    assert rejected_rows == sorted(
        (key, at_minute(len(key)), body) for key, body in malformed_files.items()
    )


def test_document_refresh_loads_drained_records_idempotently(
    spark, tmp_path, topic, table, progress, quarantine
):
    def refresh(documents):
        store = archive.DocumentStore(spark, f"{tmp_path}/store", documents)
        drain_and_refresh_documents(topic, store, table, progress, quarantine)
        return collect_rows(store.read())

    bodies_by_key = {
        "events/event-a.json": "{cut",
        "copy": make_post_json(unique_id="a", title="old"),
        "empty": "",
    }
    initial_df = make_dataframe(
        spark,
        [(key, at_minute(9), body) for key, body in bodies_by_key.items()],
        DOCUMENT_SCHEMA,
    )
    append_records(
        topic,
        make_record(0, unique_id="a", title="new"),
        make_record(1, unique_id=None),
    )
    with pytest.raises(Exception, match=FAILURE_MESSAGE):
        refresh(inject_task_failure(initial_df))
    assert refresh(initial_df) == refresh(initial_df)
    assert collect_rows(table.read().select("unique_id", "title")) == [
        ("a", "new"),
        ("a", "old"),
    ]
    rejected_df = serving.rejected_documents_table(
        spark, f"{quarantine}/documents"
    ).read()
    assert collect_rows(rejected_df) == [("empty", at_minute(9), "", "malformed")]
    assert collect_values(
        get_quarantine_table(spark, f"{quarantine}/records").read(), "src_offset"
    ) == [1]


@pytest.mark.parametrize("store", ["parquet", "relational"])
def test_retried_batch_is_written_to_live_table_exactly_once(
    spark, tmp_path, topic, progress, quarantine, store
):
    database = get_work_database(spark)

    def get_live_table():
        if store == "parquet":
            return ParquetTable(spark, f"{tmp_path}/live", LIVE_SCHEMA)
        return RelationalRecordTable(spark, database, "live", LIVE_SCHEMA)

    append_records(
        topic, make_record(0), make_record(1), make_record(2) | {"payload": b"{cut"}
    )
    failing_table = get_live_table()
    fail_after_append(failing_table)
    with pytest.raises(Exception, match=FAILURE_MESSAGE):
        load_live_table(
            topic, "earliest", failing_table, progress, quarantine, "legacy"
        )
    append_records(topic, make_record(3, follower_count="532"))
    load_live_table(topic, "earliest", get_live_table(), progress, quarantine, "legacy")
    loaded_df = get_live_table().read().select("src_offset", "follower_count")
    assert collect_rows(loaded_df) == [(0, 25_000), (1, 25_000), (3, None)]
    rejected_df = get_quarantine_table(spark, quarantine).read()
    assert collect_rows(rejected_df) == [(at_minute(0), 0, 2, "malformed", b"{cut")]


def test_daily_run_refreshes_only_after_successful_drain(
    spark, tmp_path, topic, table, progress, quarantine
):
    initial_df = make_dataframe(
        spark, [raw_event(0, unique_id="a", title="archived")], RAW_EVENT_SCHEMA
    )
    event_archive = EventArchive(spark, f"{tmp_path}/archive", initial_df)
    failing_archive = EventArchive(
        spark, f"{tmp_path}/archive", inject_task_failure(initial_df)
    )
    append_records(
        topic,
        make_record(0, unique_id="a"),
        make_record(1, unique_id="b", title="drained"),
    )
    with pytest.raises(Exception, match=FAILURE_MESSAGE):
        drain_and_refresh(topic, failing_archive, table, progress, quarantine)
    assert table.is_new()

    drain_and_refresh(topic, event_archive, table, progress, quarantine)
    remove_last_batch_commit(progress)
    for progress_dir in (progress, f"{tmp_path}/lost-progress"):
        drain_and_refresh(topic, event_archive, table, progress_dir, quarantine)
    assert collect_values(event_archive.read(), "src_offset") == [0, 1]
    assert collect_values(table.read(), "title") == ["archived", "drained"]


def test_batch_and_live_paths_clean_identically_and_advance_independently(
    spark, tmp_path
):
    pipeline = LambdaPipeline(spark, str(tmp_path))
    edits = [
        (n, at_minute(0), make_post_json(title=f"edit {n}", follower_count="1.5k"))
        for n in range(6)
    ]
    pipeline.ingest(make_dataframe(spark, edits[:3], REQUEST_SCHEMA))
    pipeline.run_live_path()
    pipeline.ingest(make_dataframe(spark, edits[:2:-1], REQUEST_SCHEMA))
    pipeline.run_batch_path()
    assert collect_rows(pipeline.compare_by_category()) == [
        ("travel", 3, 1, 1500, 1500)
    ]
    pipeline.run_live_path()
    last_edit = (
        pipeline.live_table.read().where("title = 'edit 5'").select(*SERVING_COLUMNS)
    )
    assert collect_rows(pipeline.batch_table.read()) == collect_rows(last_edit)


def test_merge_applies_only_newer_events_and_is_idempotent(spark, tmp_path):
    existing_rows = [
        raw_event(n, at_minute(5), unique_id=key, title="stored")
        for n, key in enumerate("abc")
    ]
    incoming_rows = [
        existing_rows[0] | {"title": "same place"},
        raw_event(7, at_minute(1), unique_id="b", title="older"),
        raw_event(8, at_minute(6), unique_id="c", title=None),
        raw_event(9, at_minute(0), unique_id="d", title="new"),
    ]
    events = clean_events(make_dataframe(spark, incoming_rows, RAW_EVENT_SCHEMA))
    table = serving.IncrementalServingTable(spark, str(tmp_path))
    table.rebuild(make_dataframe(spark, existing_rows, RAW_EVENT_SCHEMA))
    with pytest.raises(Exception, match=FAILURE_MESSAGE):
        table.merge(events.union(inject_task_failure(events)))
    assert collect_values(table.read(), "action") == ["kept"] * 3
    for _ in range(2):
        table.merge(events)
        assert collect_rows(table.read().select("unique_id", "title", "action")) == [
            ("a", "stored", "kept"),
            ("b", "stored", "kept"),
            ("c", None, "updated"),
            ("d", "new", "inserted"),
        ]


def test_backfill_replaces_only_target_month_partitions(strained_spark, tmp_path):
    def make_events(*months):
        rows = [
            raw_event(month, datetime(2024, month, 1, tzinfo=UTC)) for month in months
        ]
        return make_dataframe(strained_spark, rows, RAW_EVENT_SCHEMA)

    def get_run_ids_by_month():
        return collect_rows(history.read().selectExpr("month(ingest_month)", "run_id"))

    history = CleanedHistory(strained_spark, str(tmp_path))
    history.load(make_events(1, 2, 2, 3, 4), run_id=1)
    original_mtimes = {
        file: file.stat().st_mtime_ns for file in tmp_path.rglob("*.parquet")
    }
    february = date(2024, 2, 15)
    march = date(2024, 3, 15)
    with pytest.raises(Exception, match=FAILURE_MESSAGE):
        history.backfill(
            inject_task_failure(make_events(2, 3)), february, march, run_id=2
        )
    assert get_run_ids_by_month() == [(1, 1), (2, 1), (3, 1), (4, 1)]
    for _ in range(2):
        history.backfill(make_events(1, 2, 4), february, march, run_id=2)
        assert get_run_ids_by_month() == [(1, 1), (2, 2), (4, 1)]
    assert {
        file: file.stat().st_mtime_ns for file in original_mtimes
    } == original_mtimes
    assert len(history.hidden_paths()) == 3


def test_archive_compaction_is_idempotent(spark, odd_dir, tmp_path):
    raw_events = InputTables(spark, odd_dir).raw_events()
    compacted_df = archive.compact_archive(raw_events, str(tmp_path))
    recompacted_df = archive.compact_archive(compacted_df, str(tmp_path))
    assert collect_rows(recompacted_df.select(raw_events.columns)) == collect_rows(
        compacted_df.select(raw_events.columns)
    )
