"""Tests comparing ranking, row numbering, pagination, sampling and windows with plain Python."""

import hashlib
from itertools import accumulate, groupby
from random import Random

import pytest
from pyspark.sql.functions import col, lit, spark_partition_id, zeroifnull

from postflow.operators.positions import NumberedRows, number_rows, paginate, resample
from postflow.operators.ranking import latest_per_key, top_k
from postflow.operators.stretches import (
    Stretches,
    running_max,
    running_min,
    running_sum,
)
from postflow.schema import RAW_EVENT_SCHEMA
from postflow.session import HOT_KEY_SETTING
from tests.comparison import sort_rows, get_physical_plan, collect_rows, collect_values
from tests.failures import fail_first_attempts
from tests.samples import make_dataframe, at_minute, raw_event

SORT_COLUMNS = ["number", "text"]


@pytest.fixture(scope="module")
def unordered():
    rng = Random(3)
    numbers = [None] * 5 + [7] * 15 + list(range(25))
    texts = [None, "", "a", "🌿", "￮"]
    return [(rng.choice(numbers), rng.choice(texts)) for _ in range(200)]


@pytest.fixture(scope="module")
def table(strained_spark, unordered):
    return make_dataframe(strained_spark, unordered, "number bigint, text string")


@pytest.fixture(scope="module")
def timeline():
    """Return sorted (key, time, value) rows, about half of which share one hot key."""
    rng = Random(5)
    keys = ["hot"] * 30 + ["warm"] * 10 + [f"cold{i}" for i in range(20)]
    values = [None, *range(1000)]
    return sorted(
        (rng.choice(keys), time, rng.choice(values)) for time in range(-900, 900)
    )


def test_latest_per_key_orders_by_time_then_partition_then_offset(spark):
    events = [
        raw_event(9, at_minute(0), 2, unique_id="a"),
        raw_event(1, at_minute(5), 0, unique_id="a", title=None),
        raw_event(8, at_minute(0), 0, unique_id="b"),
        raw_event(4, at_minute(0), 1, unique_id="b"),
        *[raw_event(5, at_minute(0), 1, unique_id="b", title="last")] * 2,
    ]
    latest_df = latest_per_key(
        make_dataframe(spark, events, RAW_EVENT_SCHEMA), ["unique_id"]
    )
    assert collect_rows(latest_df.select("unique_id", "title")) == [
        ("a", None),
        ("b", "last"),
    ]
    assert collect_rows(
        latest_per_key(latest_df.repartition(3), ["unique_id"])
    ) == collect_rows(latest_df)


def test_top_k_limits_groups_before_shuffle(spark):
    top_df = top_k(
        spark.range(100).selectExpr("id % 2 AS parity", "id"), ["parity"], ["id"], 2
    )
    assert collect_rows(top_df) == [(0, 0, 1), (0, 2, 2), (1, 1, 1), (1, 3, 2)]
    assert "Partial" in get_physical_plan(top_df).rpartition("Exchange")[2]


def test_rows_are_numbered_in_order_despite_task_retries(table, unordered):
    numbered = number_rows(fail_first_attempts(table), SORT_COLUMNS)
    assert numbered.count == len(unordered)
    assert collect_rows(numbered.rows) == [
        (n, *row) for n, row in enumerate(sort_rows(unordered))
    ]


@pytest.mark.parametrize(
    ("offset", "limit"), [(0, 30), (30, 45), (75, 110), (185, 50), (200, 5), (60, 0)]
)
def test_paginate_returns_slice_of_sorted_rows(table, unordered, offset, limit):
    expected = [(n, *row) for n, row in enumerate(sort_rows(unordered))][
        offset : offset + limit
    ]
    assert collect_rows(paginate(table, SORT_COLUMNS, offset, limit)) == expected


def test_paginate_rejects_negative_offset(table):
    with pytest.raises(ValueError, match="negative"):
        paginate(table, SORT_COLUMNS, -1, 5)


def test_resample_has_exact_size_and_is_deterministic_per_seed(table, unordered):
    rows = sort_rows(unordered)
    numbered = number_rows(table, SORT_COLUMNS)
    for seed in (1, 100):
        digests = (
            hashlib.md5(f"{seed}:{draw}".encode()).hexdigest() for draw in range(500)
        )
        positions = [int(digest[:15], 16) % len(rows) for digest in digests]
        expected = [
            (draw, position, *rows[position]) for draw, position in enumerate(positions)
        ]
        assert collect_rows(resample(numbered, 500, seed)) == expected


@pytest.mark.parametrize("n_rows", [1000, 2**33 + 1, 10**15])
def test_resample_uses_same_hashing_for_any_table_size(spark, n_rows):
    position = int(hashlib.md5(b"100:0").hexdigest()[:15], 16) % n_rows
    numbered = NumberedRows(
        make_dataframe(spark, [(position,)], "position bigint"), n_rows
    )
    assert collect_rows(resample(numbered, 1, 100)) == [(0, position)]


@pytest.mark.parametrize("hot_key_rows", [20, 100_000])
def test_window_functions_are_exact_with_and_without_hot_key_splitting(
    spark, timeline, hot_key_rows
):
    def add_window_columns(df, stretches):
        value = col("value")
        aggregates = {
            "total": running_sum(zeroifnull(value)),
            "highest": running_max(value),
            "lowest": running_min(value),
        }
        return stretches.with_running(
            stretches.with_previous(df, previous=value), **aggregates
        )

    def accumulate_ignoring_nulls(values, agg_func):
        return accumulate(
            values, lambda acc, x: agg_func({acc, x} - {None}, default=None)
        )

    expected = []
    for _, group in groupby(timeline, key=lambda row: row[0]):
        keys, times, values = zip(*group)
        totals = accumulate(value or 0 for value in values)
        extrema = accumulate_ignoring_nulls(values, max), accumulate_ignoring_nulls(
            values, min
        )
        expected += zip(keys, times, [None, *values], totals, *extrema)

    session = spark.newSession()
    session.conf.set(HOT_KEY_SETTING, hot_key_rows)
    df = make_dataframe(session, timeline, "key string, time bigint, value bigint")
    stretches = Stretches.find(df, "key", [col("time")])
    assert bool(stretches.cuts) == (hot_key_rows < len(timeline))
    for result in (
        add_window_columns(df, stretches),
        stretches.apart(df, add_window_columns),
    ):
        columns = ("key", "time", "previous", "total", "highest", "lowest")
        assert collect_rows(result.select(*columns)) == expected


def test_hot_key_window_is_distributed_across_all_partitions(strained_spark, timeline):
    df = make_dataframe(
        strained_spark, timeline, "key string, time bigint, value bigint"
    )
    stretches = Stretches.find(df, "key", [col("time")])
    hot_key_df = stretches.with_running(df, n=running_sum(lit(1))).where(
        "n > 0 AND key = 'hot'"
    )
    rows_per_partition = collect_values(
        hot_key_df.groupBy(spark_partition_id()).count(), "count"
    )
    assert len(rows_per_partition) == 3
