"""Tests for Parquet tables, relational tables and the shared workspace folder."""

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from postflow import filesystem, workspace
from postflow.plans import database
from postflow.schema import EVENT_SCHEMA, RECORD_KEY_SCHEMA
from postflow.session import temporary_settings
from postflow.sources import tables
from postflow.sources.cassandra import CassandraTable
from postflow.sources.relational import Database, RelationalRecordTable, RelationalTable
from postflow.sources.tables import ParquetTable, SummaryTable, UpsertTable
from postflow.streaming.live_load import LIVE_SCHEMA
from tests.comparison import get_physical_plan, collect_rows, collect_values
from tests.failures import FAILURE_MESSAGE, inject_task_failure, fail_first_attempts
from tests.samples import make_dataframe

COUNTS_SCHEMA = "key string, n bigint"


def add_up(rows):
    return rows.groupBy("key").agg(F.sum("n").alias("n"))


def test_append_is_idempotent_per_label(spark, tmp_path):
    for label in ("a", "a", "b", "", ""):
        table = ParquetTable(spark, str(tmp_path), "id bigint")
        assert collect_values(table.append(spark.range(1), label), "id") == [0]
    assert table.read().count() == 4


def test_failed_write_leaves_table_unchanged(spark, tmp_path):
    table = ParquetTable(spark, str(tmp_path), "id bigint")
    table.replace(spark.range(2))
    for write in (table.replace, table.append):
        with pytest.raises(Exception, match=FAILURE_MESSAGE):
            write(spark.range(5).union(inject_task_failure(spark.range(5))))
        assert collect_values(table.read(), "id") == [0, 1]


def test_snapshot_remains_readable_after_replace(spark, tmp_path):
    table = ParquetTable(spark, str(tmp_path), "id bigint")
    table.replace(spark.range(2))
    snapshot = table.read()
    table.replace(fail_first_attempts(snapshot.selectExpr("id + 10 AS id")))
    assert (collect_values(snapshot, "id"), collect_values(table.read(), "id")) == (
        [0, 1],
        [10, 11],
    )


def test_folders_from_previous_runs_are_listed_but_not_deleted(spark, tmp_path):
    for _ in range(3):
        table = ParquetTable(spark, str(tmp_path), "id bigint")
        table.replace(spark.range(1))
    assert (len(list(tmp_path.iterdir())), len(table.hidden_paths())) == (3, 2)


@pytest.mark.parametrize(
    ("kind", "arguments", "for_all"),
    [
        (ParquetTable, (), [1, 2, 3, 4, 5, 6, 7]),
        (UpsertTable, (["key"],), [7]),
        (SummaryTable, (add_up,), [28]),
    ],
)
def test_compaction_preserves_rows_and_reduces_folder_count(
    spark, tmp_path, monkeypatch, side_by_side, kind, arguments, for_all
):
    def check(kind, arguments, for_all):
        table = kind(spark, str(tmp_path / kind.__name__), COUNTS_SCHEMA, *arguments)
        for n in range(1, 8):
            for _ in ("first attempt", "retry"):
                table.append(
                    make_dataframe(
                        spark, [("all", n), (f"only {n}", n)], COUNTS_SCHEMA
                    ),
                    f"batch_{n}",
                )
                table.compact()
        expected = [("all", n) for n in for_all] + [
            (f"only {n}", n) for n in range(1, 8)
        ]
        assert collect_rows(table.read()) == expected
        assert len({Path(file).parent for file in table.read().inputFiles()}) == 3

    monkeypatch.setattr(tables, "COMPACTION_FAN_IN", 2)
    side_by_side(check)


def test_compaction_skips_large_appended_folders(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(tables, "COMPACTION_FAN_IN", 2)
    monkeypatch.setattr(tables, "MAX_APPENDED_BYTES_TO_MERGE", 100)
    table = ParquetTable(spark, str(tmp_path), "id bigint")
    for _ in range(2):
        table.append(spark.range(3))
        table.compact()
    assert (table.read().count(), table.hidden_paths()) == (6, [])


def test_partitioned_jdbc_read_returns_all_rows(spark, odd_rows):
    embedded_db = database.get_work_database(spark)
    table = RelationalTable(
        spark, embedded_db, "posts", '"index"', 'LENGTH("tag_list")'
    )
    df = make_dataframe(spark, odd_rows["source_posts"], EVENT_SCHEMA)
    table.append(df.limit(3))
    table.replace(df)
    assert collect_rows(table.read()) == collect_rows(df)
    assert table.read().rdd.getNumPartitions() == embedded_db.max_connections
    predicates = table.predicates()
    assert all(predicate.startswith('"index"') for predicate in predicates)
    assert sum(" = " in predicate for predicate in predicates) > 1


def test_live_table_prunes_columns_and_is_not_created_on_read(spark):
    table = RelationalRecordTable(
        spark, database.get_work_database(spark), "live", LIVE_SCHEMA
    )
    with pytest.raises(Exception, match="does not exist"):
        table.read()
    table.create()
    titles = table.read().select("title")
    assert titles.collect() == [] and "description" not in get_physical_plan(titles)


def test_partial_batch_is_completed_and_deduplicated_on_read(spark):
    embedded_db = database.get_work_database(spark)
    raw_table = RelationalTable(
        spark, embedded_db, "records", embedded_db.quote("src_offset")
    )
    raw_table.append(make_dataframe(spark, [(0, 1), (0, 1), (0, 2)], RECORD_KEY_SCHEMA))
    table = RelationalRecordTable(spark, embedded_db, "records", RECORD_KEY_SCHEMA)
    table.append(make_dataframe(spark, [(0, 1), (0, 2), (1, 2)], RECORD_KEY_SCHEMA))
    assert raw_table.read().count() == 4
    assert collect_rows(table.read()) == [(0, 1), (0, 2), (1, 2)]


def test_database_quotes_identifiers_by_dialect_and_hides_credentials():
    # This is a dummy password used only for testing.
    mysql = Database(
        "jdbc:mysql://db.example.com/posts?password=sesame", {"password": "sesame"}
    )
    assert mysql.quote("index") == "`index`"
    assert Database("jdbc:postgresql://db.example.com/posts").quote('a"b') == '"a""b"'
    assert "sesame" not in repr(mysql)


def test_embedded_database_is_not_used_on_cluster(spark, monkeypatch):
    monkeypatch.setattr(database, "runs_in_one_process", lambda _: False)
    assert database.get_work_database(spark) is None
    url = "jdbc:postgresql://db.example.com/posts"
    with temporary_settings(spark, {database.DATABASE_SETTING: url}):
        assert database.get_work_database(spark).url == url
    assert spark.conf.get(database.DATABASE_SETTING, None) is None


def test_connector_table_supports_append_and_replace(spark, tmp_path):
    options = {"path": f"{tmp_path}/posts"}
    table = CassandraTable(spark, "content", "posts", options, connector="parquet")
    table.append(spark.range(5))
    table.replace(spark.range(2))
    table.append(spark.range(1))
    assert collect_values(table.read(), "id") == [0, 0, 1]


def test_materialize_writes_to_checkpoint_dir(spark):
    (file,) = workspace.materialize(
        spark.range(1, numPartitions=1), "numbers"
    ).inputFiles()
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert checkpoint_dir.removeprefix("file:") in file


def test_cluster_requires_configured_shared_folder(spark, monkeypatch):
    monkeypatch.setattr(workspace, "SHARED_FOLDER_SETTING", "spark.postflow.unset")
    monkeypatch.setattr(workspace, "runs_on_one_machine", lambda _: False)
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    with pytest.raises(ValueError, match="every executor"):
        workspace.get_shared_folder(spark)


def test_iteration_counts_rows_once_on_task_retry_and_deletes_previous_step(spark):
    state = workspace.IterationState(spark, "numbers")
    first = state.advance(spark.range(10))
    previous_file = first.rows.inputFiles()[0]
    second = state.advance(fail_first_attempts(first.rows), total=F.sum("id"))
    assert (second.count, second.measures, second.rows.count()) == (
        10,
        {"total": 45},
        10,
    )
    assert not filesystem.exists(spark, previous_file)


def test_work_scope_deletes_only_folders_created_in_scope(spark):
    def materialize_file():
        return workspace.materialize(spark.range(1), "numbers").inputFiles()[0]

    existing_file = materialize_file()
    with workspace.work_scope(spark):
        scoped_file = materialize_file()
    files = [existing_file, scoped_file, materialize_file()]
    assert [filesystem.exists(spark, file) for file in files] == [True, False, True]


def test_release_deletes_only_managed_folders(spark, tmp_path):
    folders = filesystem.OwnFolders(spark, str(tmp_path))
    paths = [Path(folders.new("own")), tmp_path / "foreign"]
    for path in paths:
        path.mkdir()
        folders.release(str(path))
    assert [path.exists() for path in paths] == [False, True]
