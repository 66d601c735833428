"""Live results do not depend on arrival order, batch sizes, restarts or retries."""

import time
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path
from random import Random

import pytest
from pyspark import SparkFiles
from pyspark.errors import StreamingQueryException

from postflow.operators.events import live_events
from postflow.plans.definitions import load_sql_definition, with_shared_relations
from postflow.plans.inputs import InputTables
from postflow.schema import RECORD_SCHEMA, REQUEST_SCHEMA
from postflow.sources import tables
from postflow.streaming.monitoring import DailyReach, IngestHealth
from postflow.streaming.posts import CategoryTotals, LatestPosts, ResendFilter
from postflow.streaming.profiles import (
    ClosedProfileWindows,
    ProfileGains,
    ProfilePopularity,
    TopProfiles,
)
from postflow.streaming.request_delivery import (
    RequestDelivery,
    union_requests_and_records,
)
from postflow.streaming.sessions import PostingSessions
from postflow.streaming.view import IncrementalView
from tests.comparison import (
    assert_matches_sql,
    get_physical_plan,
    collect_rows,
    collect_values,
)
from tests.failures import FAILURE_MESSAGE, remove_last_batch_commit, fail_after_append
from tests.samples import (
    SCHEMAS,
    make_post_json,
    make_dataframe,
    at_minute,
    make_record,
    write_rows,
)

# Sketches count so few values exactly.
DAILY_REACH_SQL = with_shared_relations("""
    SELECT ingested_at::DATE AS ingest_date, count(*) AS n_events,
           count(DISTINCT unique_id) AS approx_posts, count(DISTINCT poster_name) AS approx_profiles
    FROM live_events GROUP BY ALL
""")

SQL_BY_VIEW = {
    RequestDelivery: load_sql_definition("live_request_delivery"),
    PostingSessions: load_sql_definition("live_posting_sessions"),
    TopProfiles: load_sql_definition("live_top_profiles"),
    ProfileGains: load_sql_definition("live_profile_gains"),
    CategoryTotals: load_sql_definition("live_category_totals"),
    ProfilePopularity: load_sql_definition("live_profile_popularity"),
    LatestPosts: load_sql_definition("live_latest_post_upsert"),
    ResendFilter: load_sql_definition("live_resend_filter"),
    IngestHealth: load_sql_definition("live_ingest_health"),
    DailyReach: DAILY_REACH_SQL,
}


def get_input_stream(kind, inputs):
    if kind is RequestDelivery:
        return union_requests_and_records(
            inputs.request_stream(), inputs.topic().subscribe()
        )
    return inputs.request_stream() if kind is IngestHealth else inputs.event_stream()


@pytest.mark.parametrize("kind", SQL_BY_VIEW)
def test_a_view_is_exact_after_shuffled_arrivals_stops_and_retries(
    spark, odd_rows, odd_dir, tmp_path, monkeypatch, side_by_side, kind
):
    def check(kind):
        folder = tmp_path / kind.__name__
        stream = get_input_stream(kind, InputTables(spark, str(folder)))
        history = [InputTables(spark, odd_dir).events()] if kind is ProfileGains else []

        def restarted():
            return kind(spark, f"{folder}/view", *history)

        def arrive(share):
            for table in ("post_log", "post_requests"):
                rows = Random(7).sample(odd_rows[table], len(odd_rows[table]))
                write_rows(folder / f"{table}.parquet", rows[share], SCHEMAS[table])

        arrive(slice(0, 120))
        restarted().follow(stream)

        arrive(slice(120, -25))
        view = restarted()
        if isinstance(view, IncrementalView):
            fail_after_append(view.tables[0])
            with pytest.raises(StreamingQueryException, match=FAILURE_MESSAGE):
                view.follow(stream)
        restarted().follow(stream)
        remove_last_batch_commit(view.progress)

        arrive(slice(-25, None))
        assert assert_matches_sql(
            restarted().catch_up(stream), odd_dir, SQL_BY_VIEW[kind]
        )

    monkeypatch.setattr(tables, "COMPACTION_FAN_IN", 2)
    side_by_side(check)


def test_the_latest_posts_are_read_by_column_after_several_batches(spark, tmp_path):
    view = LatestPosts(spark, f"{tmp_path}/view")
    for offset, at in enumerate((5, 9, 1)):
        arriving = [make_record(offset, at_minute(at), title=f"at {at}")]
        view.store(
            view.select(live_events(make_dataframe(spark, arriving, RECORD_SCHEMA))),
            f"b{offset}",
        )
    titles = view.read().select("title", "n_events")
    assert collect_rows(titles) == [
        ("at 9", 3)
    ] and "description" not in get_physical_plan(titles)


def test_a_session_that_never_pauses_is_not_counted_afresh(spark, tmp_path):
    view = PostingSessions(spark, str(tmp_path))
    for offset, name in enumerate("abbc"):
        arriving = [make_record(offset, at_minute(20 * offset), unique_id=name)]
        view.store(
            view.select(live_events(make_dataframe(spark, arriving, RECORD_SCHEMA))),
            f"b{offset}",
        )
        # With its stored rows gone, the first batch can only show in the running counts.
        for file in tmp_path.glob("members/*-b0-*/*.parquet"):
            file.unlink()
    assert collect_rows(view.read()) == [("user_1", at_minute(0), at_minute(60), 4, 3)]


def test_a_late_event_reopens_only_its_own_windows(spark, tmp_path):
    view = TopProfiles(spark, str(tmp_path))
    for batch, times in enumerate([(0, 3000, 6000), (20, 6000)]):
        arriving = [
            make_record(10 * batch + number, at_minute(at))
            for number, at in enumerate(times)
        ]
        view.store(
            view.select(live_events(make_dataframe(spark, arriving, RECORD_SCHEMA))),
            f"b{batch}",
        )
    late = {-30: 2, -15: 2, 0: 2, 15: 1}
    current = dict.fromkeys(range(5955, 6001, 15), 2)
    (written,) = tmp_path.glob("lists/*-b1-*")
    rewritten = spark.read.parquet(str(written)).select("window_start", "n_events")
    assert collect_rows(rewritten) == [
        (at_minute(start), n) for start, n in (late | current).items()
    ]
    assert sum(collect_values(view.read(), "n_events")) == 5 * 4


def test_a_view_with_an_interval_goes_on_until_it_is_stopped(spark, tmp_path):
    session = spark.newSession()
    view = ProfilePopularity(session, f"{tmp_path}/view")
    stream = InputTables(session, str(tmp_path)).event_stream()
    with ThreadPoolExecutor(1) as pool:
        following = pool.submit(view.follow, stream, "100 milliseconds")
        while not (session.streams.active or following.done()):
            time.sleep(0.1)
        (running,) = session.streams.active
        try:
            for n_events in (1, 2):
                write_rows(
                    tmp_path / "post_log.parquet",
                    [make_record(n_events)],
                    RECORD_SCHEMA,
                )
                # The first call can be answered by a trigger that began before the file was there.
                running.processAllAvailable()
                running.processAllAvailable()
                assert collect_values(view.read(), "n_events") == [n_events]
        finally:
            running.stop()
        following.result()


def test_a_window_is_published_once_and_later_events_are_dropped(spark, tmp_path):
    # What arrives in each run, as poster and minute, and the hours that it closes.
    runs = [
        ([("a", 0), ("a", 20), ("b", 40), (None, 500)], []),
        ([("b", 69.99)], []),
        ([("a", 50), ("b", 70)], [(0, "a", 3), (0, "b", 1)]),
        ([("a", 55), ("a", 61), ("a", 240)], [(60, "a", 1), (60, "b", 2)]),
    ]
    stream = InputTables(spark, str(tmp_path)).event_stream()
    published = []
    for run, (arrivals, closed) in enumerate(runs):
        records = [
            make_record(10 * run + number, at_minute(at), poster_name=poster)
            for number, (poster, at) in enumerate(arrivals)
        ]
        write_rows(tmp_path / "post_log.parquet", records, RECORD_SCHEMA)
        windows = ClosedProfileWindows(spark, f"{tmp_path}/view").catch_up(stream)
        published += [
            (at_minute(start), poster, n_events) for start, poster, n_events in closed
        ]
        assert (
            collect_rows(windows.select("window_start", "poster_name", "n_events"))
            == published
        )


def test_the_state_of_closed_windows_reserves_no_disk_space(spark, tmp_path):
    write_rows(tmp_path / "post_log.parquet", [make_record(0)], RECORD_SCHEMA)
    stream = InputTables(spark, str(tmp_path)).event_stream()
    ClosedProfileWindows(spark, f"{tmp_path}/view").follow(stream)
    local_folder = Path(SparkFiles.getRootDirectory()).parent
    for manifest in local_folder.glob("StateStoreId*/workingDir*/MANIFEST-*"):
        assert manifest.stat().st_blocks * 512 < 1 << 20


def test_a_short_run_saves_a_snapshot_even_of_state_that_was_logged(spark, tmp_path):
    logging = spark.newSession()
    logging.conf.set(
        "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled", True
    )
    sent = [{}, {}, {"poster_name": "", "follower_count": None}, {"poster_name": None}]
    for run, (session, at) in enumerate([(logging, 0), (spark, 30), (spark, 70)]):
        records = [
            make_record(10 * run + n, at_minute(at), **fields)
            for n, fields in enumerate(sent)
        ]
        write_rows(tmp_path / "post_log.parquet", records, RECORD_SCHEMA)
        view = ClosedProfileWindows(session, f"{tmp_path}/view")
        view.follow(InputTables(session, str(tmp_path)).event_stream())
        saved = Path(view.progress, "checkpoint/state/0/0").iterdir()
        forms = {int(file.stem): file.suffix for file in saved if file.stem.isdigit()}
        assert forms[max(forms)] == (".changelog" if session is logging else ".zip")
    hour = (at_minute(0), at_minute(60))
    assert collect_rows(view.read()) == [
        (*hour, "", 2, None),
        (*hour, "user_1", 4, 25000),
    ]


def test_a_request_is_kept_for_resending_until_its_record_arrives(spark, tmp_path):
    stream = get_input_stream(RequestDelivery, InputTables(spark, str(tmp_path)))
    view = RequestDelivery(spark, f"{tmp_path}/view")
    requests = [
        (number, at_minute(0), make_post_json(unique_id=name))
        for number, name in enumerate("ab")
    ]
    write_rows(tmp_path / "post_requests.parquet", requests, REQUEST_SCHEMA)
    view.follow(stream)
    assert collect_rows(view.undelivered()) == requests

    records = [
        make_record(0, at_minute(5), unique_id="a"),
        make_record(1, at_minute(5.01), unique_id="b"),
    ]
    write_rows(tmp_path / "post_log.parquet", records, RECORD_SCHEMA)
    view.follow(stream)
    assert collect_values(view.undelivered(), "request_id") == [1]
