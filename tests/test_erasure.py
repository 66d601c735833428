"""Tests for profile erasure across data stores. The malformed documents are synthetic."""

import pytest

from postflow.jobs.erasure import erase_profiles
from postflow.operators.events import get_latest_posts, live_events
from postflow.schema import (
    DOCUMENT_SCHEMA,
    ERASURE_SCHEMA,
    RAW_EVENT_SCHEMA,
    RECORD_SCHEMA,
    SERVING_SCHEMA,
)
from postflow.sources.tables import ParquetTable
from postflow.sources.topics import ParquetTopic
from postflow.streaming.live_load import LIVE_SCHEMA
from tests.comparison import get_physical_plan, collect_values
from tests.failures import FAILURE_MESSAGE, inject_task_failure
from tests.samples import (
    make_post_json,
    make_dataframe,
    at_minute,
    raw_event,
    make_record,
    write_rows,
)

ERASURE_REQUESTS = [
    (1, "ann", at_minute(-9)),
    (2, "ann", at_minute(5)),
    (3, "", at_minute(9)),
    (4, None, at_minute(9)),
]


def make_table(df, path, schema):
    table = ParquetTable(df.sparkSession, str(path), schema)
    table.replace(df)
    return table


def test_failed_erasure_completes_on_retry_and_leaves_no_copies(spark, tmp_path):
    event_specs = [
        ("a", "ann", 5),
        ("a", "bob", 9),
        ("later", "ann", 6),
        ("case", "Ann", 0),
        ("e", "", 0),
    ]
    event_specs += [("on-topic", "bob", 0)]
    events = [
        raw_event(offset, at_minute(minute), unique_id=post_id, poster_name=poster)
        for offset, (post_id, poster, minute) in enumerate(event_specs)
    ]
    bodies_by_key = {
        "events/event-a.json": "{cut",
        "copy-of-a": make_post_json(unique_id="a"),
        "no-id": make_post_json(unique_id=None, poster_name="ann"),
        "events/event-in-store.json": make_post_json(
            unique_id="in-store", poster_name="ann"
        ),
        "broken": "",
    }
    records = [
        make_record(n, unique_id=post_id)
        for n, post_id in enumerate(["a", "in-store", "other"])
    ]
    topic = ParquetTopic(spark, f"{tmp_path}/topic")
    write_rows(
        topic.path,
        [*records, make_record(3, unique_id="on-topic", poster_name="ann")],
        RECORD_SCHEMA,
    )
    archive = make_table(
        make_dataframe(spark, events * 2, RAW_EVENT_SCHEMA),
        tmp_path / "a",
        RAW_EVENT_SCHEMA,
    )
    documents_df = make_dataframe(
        spark,
        [(key, at_minute(0), body) for key, body in bodies_by_key.items()],
        DOCUMENT_SCHEMA,
    )
    documents = make_table(documents_df, tmp_path / "d", DOCUMENT_SCHEMA)
    batch_table = make_table(
        get_latest_posts(archive.read()), tmp_path / "b", SERVING_SCHEMA
    )
    live_table = make_table(live_events(topic.read()), tmp_path / "l", LIVE_SCHEMA)

    def run_erasure():
        requests = make_dataframe(spark, ERASURE_REQUESTS, ERASURE_SCHEMA)
        return erase_profiles(
            requests,
            topic,
            archive,
            documents,
            [batch_table, live_table],
            f"{tmp_path}/ledger",
        )

    documents.replace = lambda df: ParquetTable.replace(
        documents, inject_task_failure(df)
    )
    with pytest.raises(Exception, match=FAILURE_MESSAGE):
        run_erasure()
    del documents.replace
    assert run_erasure() == []
    versions = sorted(tmp_path.glob("?/batch-*/_SUCCESS"))
    assert (
        run_erasure() == [] and sorted(tmp_path.glob("?/batch-*/_SUCCESS")) == versions
    )
    assert len(versions) == 4
    assert collect_values(archive.read(), "unique_id") == sorted(
        ["case", "e", "later"] * 2
    )
    assert collect_values(batch_table.read(), "unique_id") == ["case", "e", "later"]
    assert collect_values(live_table.read(), "unique_id") == ["other"]
    assert collect_values(documents.read(), "object_key") == ["broken"]


def track_rows_read(table):
    """Patch `table.read` to count the rows read and return the accumulator."""
    rows_read = table.spark.sparkContext.accumulator(0)
    original_read = table.read

    def count_rows(batches):
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch

    table.read = lambda: original_read().mapInArrow(count_rows, table.schema)
    return rows_read


def test_stores_with_nulls_and_duplicates_are_scanned_once_per_step(spark, tmp_path):
    event_specs = [("a", "ann"), ("a", None), (None, "ann"), ("b", None), ("c", "")]
    rows = [
        raw_event(n, unique_id=post_id, poster_name=poster)
        for n, (post_id, poster) in enumerate(event_specs)
    ]
    events = make_dataframe(spark, rows * 2, RAW_EVENT_SCHEMA)
    document_rows = [
        ("twice", at_minute(0), make_post_json(unique_id="a")),
        ("twice", at_minute(0), make_post_json(unique_id="b")),
        ("timeless", None, make_post_json(unique_id="c", poster_name="ann")),
        (None, at_minute(0), make_post_json(unique_id="a", poster_name="ann")),
    ]
    archive = make_table(events, tmp_path / "a", RAW_EVENT_SCHEMA)
    documents = make_table(
        make_dataframe(spark, document_rows, DOCUMENT_SCHEMA),
        tmp_path / "d",
        DOCUMENT_SCHEMA,
    )
    batch_table = make_table(
        get_latest_posts(events.where("unique_id = 'b'")),
        tmp_path / "b",
        SERVING_SCHEMA,
    )
    archive_rows_read = track_rows_read(archive)
    batch_rows_read = track_rows_read(batch_table)
    requests = make_dataframe(spark, ERASURE_REQUESTS, ERASURE_SCHEMA)
    topic = ParquetTopic(spark, f"{tmp_path}/t")
    erase_profiles(
        requests, topic, archive, documents, [batch_table], f"{tmp_path}/ledger"
    )
    # The archive is scanned for post ownership, keys and retained rows; the unaffected table only for keys.
    assert (archive_rows_read.value, batch_rows_read.value) == (3 * events.count(), 1)
    assert collect_values(archive.read(), "unique_id") == [
        "b",
        "b",
        "c",
        "c",
        None,
        None,
    ]
    assert collect_values(documents.read(), "object_key") == ["timeless", None]


def test_versions_from_other_runs_are_reported_but_not_deleted(spark, tmp_path):
    events = make_dataframe(spark, [raw_event(0, poster_name="ann")], RAW_EVENT_SCHEMA)
    make_table(events, tmp_path / "archive", RAW_EVENT_SCHEMA)
    (old_version,) = (tmp_path / "archive").iterdir()
    archive = ParquetTable(spark, f"{tmp_path}/archive", RAW_EVENT_SCHEMA)
    documents = ParquetTable(spark, f"{tmp_path}/documents", DOCUMENT_SCHEMA)
    requests = make_dataframe(spark, ERASURE_REQUESTS, ERASURE_SCHEMA)
    topic = ParquetTopic(spark, f"{tmp_path}/t")
    remaining_versions = erase_profiles(
        requests, topic, archive, documents, [], f"{tmp_path}/ledger"
    )
    assert (remaining_versions, old_version.exists(), archive.read().count()) == (
        [str(old_version)],
        True,
        0,
    )


def test_no_store_is_shuffled_when_ledger_is_too_large_to_broadcast(
    strained_spark, tmp_path
):
    spark, plans = strained_spark, []

    class PlanRecordingTable(ParquetTable):
        def replace(self, df):
            plans.append(get_physical_plan(df))
            super().replace(df)

    posts = [{"unique_id": name, "poster_name": name} for name in ("ann", "bob")]
    events = make_dataframe(
        spark, [raw_event(n, **post) for n, post in enumerate(posts)], RAW_EVENT_SCHEMA
    )
    records = make_dataframe(
        spark, [make_record(n, **post) for n, post in enumerate(posts)], RECORD_SCHEMA
    )
    document_rows = [
        (post["unique_id"], at_minute(0), make_post_json(**post)) for post in posts
    ]
    stores = []
    for df, schema in (
        (events, RAW_EVENT_SCHEMA),
        (make_dataframe(spark, document_rows, DOCUMENT_SCHEMA), DOCUMENT_SCHEMA),
        (get_latest_posts(events), SERVING_SCHEMA),
        (live_events(records), LIVE_SCHEMA),
    ):
        seeded_table = make_table(df, tmp_path / str(len(stores)), schema)
        stores.append(PlanRecordingTable(spark, seeded_table.path, schema))
    archive, documents, *serving_tables = stores
    requests = make_dataframe(spark, ERASURE_REQUESTS, ERASURE_SCHEMA)
    topic = ParquetTopic(spark, f"{tmp_path}/t")
    erase_profiles(
        requests, topic, archive, documents, serving_tables, f"{tmp_path}/ledger"
    )
    assert ["Exchange hashpartitioning" in plan for plan in plans] == [False] * 4
    assert [
        collect_values(table.read(), "unique_id")
        for table in (archive, *serving_tables)
    ] == [["bob"]] * 3
    assert collect_values(documents.read(), "object_key") == ["bob"]
