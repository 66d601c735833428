"""End-to-end CLI tests, from the config file to the stored output."""

import tomllib
from pathlib import Path

import pytest
from pyspark.errors import AnalysisException

from postflow.cli import main
from postflow.deployment import Deployment, SettingsError
from postflow.plans.catalog import discover_plans
from postflow.plans.database import get_work_database
from postflow.schema import ERASURE_SCHEMA, EVENT_SCHEMA, REQUEST_SCHEMA
from postflow.sources.relational import RelationalTable
from tests.comparison import query_rows, collect_rows
from tests.samples import (
    make_post_json,
    make_dataframe,
    at_minute,
    make_post,
    write_rows,
)

EXAMPLES_DIR = Path(__file__).parents[1] / "examples"


def test_deployment_jobs_run_end_to_end(spark, tmp_path, monkeypatch):
    def run_cli(*args):
        main([*args, "--config", str(EXAMPLES_DIR / "parquet.toml")])

    monkeypatch.setenv("POSTFLOW_HOME", str(tmp_path))
    requests = [
        (1, at_minute(0), make_post_json()),
        (2, at_minute(1), make_post_json(title="it's")),
        (3, at_minute(2), None),
    ]
    write_rows(tmp_path / "requests", requests, REQUEST_SCHEMA)
    write_rows(tmp_path / "source", [make_post(unique_id="from-source")], EVENT_SCHEMA)
    run_cli("ingest")
    run_cli("publish-source", "--draws", "3")
    for job in ("archive-records", "load-live", "daily"):
        run_cli(job)
    run_cli("follow", "profile_popularity")
    run_cli("backfill", "2023-12", "2024-01", "--run-id", "7")
    counts_sql = """SELECT (SELECT count(*) FROM topic) AS a, (SELECT count(*) FROM live) AS b,
                       (SELECT sum(n_events) FROM profile_popularity) AS c,
                       (SELECT count(*) FROM posts) AS d, (SELECT sum(run_id) FROM history) AS e,
                       (SELECT count(*) FROM serving WHERE title = :title) AS f"""
    run_cli("sql", counts_sql, "--set", "title=it's", "--output", f"{tmp_path}/counts")
    assert collect_rows(spark.read.parquet(f"{tmp_path}/counts")) == [
        (5, 5, 5, 2, 14, 1)
    ]
    assert spark.read.parquet(f"{tmp_path}/records").count() == 5


def test_repair_and_export_jobs_run_end_to_end(spark, tmp_path, monkeypatch, capsys):
    def run_cli(*args):
        main([*args, "--config", str(EXAMPLES_DIR / "parquet.toml")])

    monkeypatch.setenv("POSTFLOW_HOME", str(tmp_path))
    (tmp_path / "documents").mkdir()
    write_rows(
        tmp_path / "requests",
        [(1, at_minute(0), make_post_json(title=None))],
        REQUEST_SCHEMA,
    )
    run_cli("ingest")
    write_rows(
        tmp_path / "requests",
        [(2, at_minute(0), make_post_json(unique_id="lost"))],
        REQUEST_SCHEMA,
    )
    run_cli("resend", "2024-01-01")
    for job in ("recover-rejected", "daily", "daily-documents", "replay"):
        run_cli(job)
    run_cli("load-warehouse", "--load-id", "1", "--source", "archive")
    join_sql = (
        "SELECT unique_id, load_id FROM serving JOIN event_facts USING (unique_id)"
    )
    run_cli("sql", join_sql, "--output", f"{tmp_path}/joined")
    assert collect_rows(spark.read.parquet(f"{tmp_path}/joined")) == [
        ("lost", 1),
        ("post-7", 1),
    ]
    assert spark.read.parquet(f"{tmp_path}/keyed-topic").count() == 2
    run_cli("old-versions")
    old_versions = [
        min((tmp_path / name).iterdir())
        for name in ("serving", "state/ingest/quarantine")
    ]
    assert capsys.readouterr().out.split() == [f"file:{path}" for path in old_versions]

    write_rows(tmp_path / "erasures", [(1, "user_1", at_minute(0))], ERASURE_SCHEMA)
    run_cli("erase")
    assert len(capsys.readouterr().out.split()) == 4
    remaining_sql = "SELECT 1 FROM serving UNION SELECT 2 FROM archive UNION SELECT 3 FROM document_store"
    run_cli("sql", remaining_sql, "--output", f"{tmp_path}/left")
    assert spark.read.parquet(f"{tmp_path}/left").count() == 0


def test_sql_opens_only_referenced_tables(spark, tmp_path):
    deployment = Deployment(
        spark, {"serving": {"store": "parquet", "path": f"{tmp_path}/serving"}}
    )
    query = """WITH topic AS (SELECT * FROM Serving AS archive WHERE title LIKE '%live%') -- history
              SELECT count(*) AS posts FROM topic"""
    assert collect_rows(deployment.sql(query)) == [(0,)]
    assert not list(tmp_path.iterdir())
    with pytest.raises(AnalysisException, match="elsewhere"):
        deployment.sql("SELECT * FROM serving, elsewhere")


def test_sql_joins_relational_tables_and_documents(spark, tmp_path):
    database = get_work_database(spark)
    source = RelationalTable(spark, database, "source_posts", database.quote("index"))
    source.append(
        make_dataframe(
            spark, [make_post(), make_post(unique_id="unsent")], EVENT_SCHEMA
        )
    )
    (tmp_path / "documents").mkdir()
    (tmp_path / "documents" / "a.json").write_text(make_post_json())
    jdbc_settings = {"store": "jdbc", "url": database.url, "options": database.options}
    deployment = Deployment(
        spark,
        {
            "folders": {
                "state": f"{tmp_path}/state",
                "documents": f"{tmp_path}/documents",
            },
            "source": jdbc_settings | {"table": "source_posts"},
            "serving": jdbc_settings | {"table": "serving_posts"},
        },
    )
    deployment.load_documents()
    joined = deployment.sql("""SELECT unique_id, serving.follower_count, object_key
           FROM source LEFT JOIN serving USING (unique_id)
           LEFT JOIN documents ON unique_id = get_json_object(body, '$.unique_id')""")
    assert collect_rows(joined) == [
        ("post-7", 25_000, "a.json"),
        ("unsent", None, None),
    ]


def test_plan_accepts_typed_parameters(spark, odd_dir, tmp_path):
    as_of_args = ["--set", "moment=2024-01-01T00:00:00"]
    main(
        [
            "run",
            "serving_snapshot_as_of",
            "--data",
            odd_dir,
            *as_of_args,
            "--output",
            f"{tmp_path}/r",
        ]
    )
    expected_sql = "SELECT DISTINCT unique_id FROM archived_events WHERE ingested_at <= '2024-01-01'"
    assert collect_rows(
        spark.read.parquet(f"{tmp_path}/r").select("unique_id")
    ) == query_rows(odd_dir, expected_sql)


def test_parameters_are_safe_from_sql_injection(spark, odd_dir):
    result = discover_plans()["adhoc_sql_report"](
        spark, odd_dir, media="x' OR '1' = '1"
    )
    assert {row.n_matching for row in result.collect()} == {0}


def test_unknown_parameter_error_lists_valid_parameters(capsys):
    with pytest.raises(SystemExit):
        main(["run", "source_page", "--data", "anywhere", "--set", "size=5"])
    assert "['offset', 'limit']" in capsys.readouterr().err


def test_list_shows_every_plan_with_description(capsys):
    main(["list"])
    lines = [line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()]
    assert [name for name, description in lines if description] == list(
        discover_plans()
    )


def test_describe_shows_plan_parameters(capsys):
    main(["describe", "source_page"])
    assert "--set limit=...  (default: 500)" in capsys.readouterr().out


def test_settings_are_validated_lazily(spark, monkeypatch):
    monkeypatch.delenv("LIVE_USER", raising=False)
    settings = tomllib.loads(
        (EXAMPLES_DIR / "cluster.toml").read_text(encoding="utf-8")
    )
    deployment = Deployment(spark, settings)
    assert deployment.topic().source_options("latest")["minPartitions"] == "600"
    assert deployment.serving_table().keyspace == "content"
    with pytest.raises(SettingsError, match="LIVE_USER"):
        deployment.live_table()
    with pytest.raises(SettingsError, match="topic.store must be one of"):
        Deployment(spark, {"topic": {"store": "paper"}}).topic()
    with pytest.raises(SettingsError, match="folders.events is missing"):
        Deployment(spark, {}).event_archive()
