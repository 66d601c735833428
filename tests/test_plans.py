"""Tests that compare plans with their SQL definitions and inspect their physical plans."""

import re

import pytest

from postflow.plans import audits, loads, reports
from postflow.plans.catalog import discover_plans
from postflow.plans.definitions import load_sql_definition, has_sql_definition
from tests.comparison import assert_matches_sql, get_physical_plan, collect_rows
from tests.samples import (
    SCHEMAS,
    make_post_json,
    at_minute,
    make_post,
    make_record,
    write_rows,
)

PLANS = discover_plans()
PLANS_WITH_SQL = [name for name in PLANS if has_sql_definition(name)]


@pytest.mark.parametrize("name", PLANS_WITH_SQL)
def test_plan_matches_sql_on_sample_data(spark, sample_dir, side_by_side, name):
    def check(name):
        assert assert_matches_sql(
            PLANS[name](spark, sample_dir), sample_dir, load_sql_definition(name)
        )

    side_by_side(check)


@pytest.mark.parametrize("name", PLANS_WITH_SQL)
def test_plan_matches_sql_on_edge_cases(strained_spark, odd_dir, side_by_side, name):
    def check(name):
        result = PLANS[name](strained_spark, odd_dir)
        assert not re.search(
            "Cartesian|NestedLoop|EvalPython", get_physical_plan(result)
        )
        assert assert_matches_sql(result, odd_dir, load_sql_definition(name))

    side_by_side(check)


@pytest.mark.parametrize("name", PLANS)
def test_plan_returns_no_rows_for_empty_tables(spark, empty_dir, side_by_side, name):
    def check(name):
        assert PLANS[name](spark, empty_dir).collect() == []

    side_by_side(check)


@pytest.mark.parametrize(
    ("plan", "fields"),
    [
        (reports.top_categories_of_year, {"category", "unique_id", "ingested_at"}),
        (
            reports.top_profiles_per_category,
            {"category", "poster_name", "follower_count"},
        ),
        (audits.follower_count_conversion, {"follower_count"}),
        (audits.event_lateness_profile, {"ingested_at"}),
    ],
)
def test_scan_prunes_unused_columns(spark, sample_dir, plan, fields):
    session = spark.newSession()
    session.conf.set("spark.sql.maxMetadataStringLength", "1000")
    (read_schema,) = re.findall(
        "ReadSchema: struct<(.*)>", get_physical_plan(plan(session, sample_dir))
    )
    assert set(re.findall(r"(\w+):", read_schema)) == fields | {
        "src_partition",
        "src_offset",
    }


def test_batch_load_and_category_coverage_on_small_dataset(spark, tmp_path):
    source_posts = [
        ("art", "a"),
        ("art", "a"),
        ("art", "b"),
        ("art", "c"),
        (None, "a"),
        ("art", None),
    ]
    archived_payloads = [make_post_json(unique_id="a", follower_count="1.5k")] * 2 + [
        make_post_json(unique_id="b"),
        "",
    ]
    tables = {
        "source_posts": [
            make_post(category=category, unique_id=post_id)
            for category, post_id in source_posts
        ],
        "archive_objects": [
            (str(key), at_minute(0), payload)
            for key, payload in enumerate(archived_payloads)
        ],
        "post_log": [
            make_record(offset, unique_id=post_id)
            for offset, post_id in enumerate("aaz")
        ],
    }
    for name, rows in tables.items():
        write_rows(tmp_path / f"{name}.parquet", rows, SCHEMAS[name])
    loaded = loads.document_table_load(spark, str(tmp_path)).select(
        "unique_id", "follower_count"
    )
    assert collect_rows(loaded) == [("a", 1500), ("a", 1500), ("b", 25_000)]
    coverage = audits.category_coverage(spark, str(tmp_path))
    assert collect_rows(coverage) == [
        ("art", 3, 2, 1, 1, 1, 2),
        (None, 1, 1, 1, 1, 0, 2),
    ]
