import re

import pytest
from pyspark.sql.functions import spark_partition_id

from postflow.operators import joins
from postflow.operators.joins import (
    BloomKeyFilter,
    Salting,
    lookup_join,
    salted_join,
    tiled_join,
)
from postflow.operators.offsets import (
    get_end_offsets,
    is_at_or_after_offsets,
    exclude_stored_records,
    lookup_partition_offset,
)
from postflow.schema import RECORD_KEY_SCHEMA
from tests.comparison import get_physical_plan, collect_rows, collect_values
from tests.samples import make_dataframe, write_rows


@pytest.fixture(scope="module")
def facts(strained_spark):
    """Return a skewed fact table: 1/3 of the join keys are 0, 1/6 are -1 (unmatched), 1/6 null."""
    key_expr = "CASE WHEN id % 3 = 0 THEN 0 WHEN id % 6 = 1 THEN -1 WHEN id % 6 != 2 THEN id % 500 END"
    return strained_spark.range(3000).selectExpr(f"{key_expr} AS key", "id")


@pytest.fixture(scope="module")
def lookup(strained_spark):
    return strained_spark.range(400).selectExpr("id % 300 AS key", "id AS value")


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_plain_join(facts, lookup, how):
    joined_df = salted_join(facts, lookup, ["key"], ["id"], how)
    assert collect_rows(joined_df) == collect_rows(facts.join(lookup, "key", how))


def test_salted_join_distributes_hot_key_across_all_partitions(facts, lookup):
    joined_df = salted_join(facts, lookup, ["key"], ["id"]).withColumn(
        "task", spark_partition_id()
    )
    assert set(collect_values(joined_df.where("key = 0"), "task")) == {0, 1, 2}


def test_salting_detects_hot_keys_from_counts(facts, lookup):
    salting = Salting.from_counts(facts.groupBy("key").count(), ["key"], ["id"])
    joined_df = salting.join(facts, lookup, "left")
    assert collect_rows(joined_df) == collect_rows(facts.join(lookup, "key", "left"))
    with_partition_id = joined_df.withColumn("task", spark_partition_id())
    for hot_key_predicate in ("key = 0", "key IS NULL"):
        assert set(
            collect_values(with_partition_id.where(hot_key_predicate), "task")
        ) == {0, 1, 2}


def test_salted_join_rejects_full_outer_join(facts, lookup):
    with pytest.raises(ValueError, match="full"):
        salted_join(facts, lookup, ["key"], ["id"], "full")


@pytest.mark.parametrize(("limit", "is_broadcast"), [(3, True), (2, False)])
def test_lookup_join_broadcasts_only_within_key_limit(
    strained_spark, monkeypatch, limit, is_broadcast
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_KEYS", limit)
    changes = make_dataframe(strained_spark, [(1,), (5,), (500,)], "id bigint")
    result = lookup_join(
        changes, strained_spark.range(100).selectExpr("id", "id * 2"), "id"
    )
    assert collect_rows(result) == [(1, 2), (5, 10), (500, None)]
    assert ("Broadcast" in get_physical_plan(result)) == is_broadcast


@pytest.mark.parametrize("n_false_matches", [0, 1000], ids=["shuffled", "broadcast"])
@pytest.mark.parametrize("n_words", [1, 20, 1000], ids=["full", "crowded", "roomy"])
def test_bloom_filter_split_matches_semi_and_anti_joins(
    facts, lookup, monkeypatch, n_words, n_false_matches
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_KEYS", n_words)
    monkeypatch.setattr(joins, "MAX_BROADCAST_FALSE_MATCHES", n_false_matches)
    duplicated_df = facts.union(facts)
    matched_df, unmatched_df = BloomKeyFilter(lookup.select("key")).split(
        duplicated_df, ["id"]
    )
    assert collect_rows(matched_df) == collect_rows(
        duplicated_df.join(lookup, "key", "left_semi")
    )
    assert collect_rows(unmatched_df) == collect_rows(
        duplicated_df.join(lookup, "key", "left_anti")
    )


def test_bloom_filter_reports_matches_and_false_positives_per_table(
    facts, lookup, monkeypatch
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_KEYS", 1)
    predicates = ("key IN (0, -1)", "key IN (-1, 400)", "key IS NULL", "false")
    matches = BloomKeyFilter(lookup.select("key")).match(*map(facts.where, predicates))
    assert [
        (m.any_listed, m.n_false, collect_values(m.false_keys, "key")) for m in matches
    ] == [
        (True, 1, [-1]),
        (False, 2, [-1, 400]),
        (False, 0, []),
        (False, 0, []),
    ]


@pytest.mark.parametrize("keys", [[], [(None,)]], ids=["empty", "null"])
def test_empty_bloom_filter_matches_no_rows(facts, keys):
    matched_df, unmatched_df = BloomKeyFilter(
        make_dataframe(facts.sparkSession, keys, "key bigint")
    ).split(facts, ["id"])
    assert (collect_rows(matched_df), collect_rows(unmatched_df)) == (
        [],
        collect_rows(facts),
    )


def test_stored_records_are_excluded_by_exact_partition_and_offset(spark_in_both_modes):
    spark = spark_in_both_modes
    stored_df = make_dataframe(
        spark, [(0, 1), (0, 3), (0, 3), (1, 2), (2, 9)], RECORD_KEY_SCHEMA
    )
    incoming_df = make_dataframe(
        spark, [(0, 2), (0, 3), (0, 4), (1, 2), (3, 1)], RECORD_KEY_SCHEMA
    )
    assert collect_rows(exclude_stored_records(incoming_df, stored_df)) == [
        (0, 2),
        (0, 4),
        (3, 1),
    ]
    assert get_end_offsets(stored_df) == {0: 4, 1: 3, 2: 10}


def test_tiled_join_matches_plain_join(strained_spark):
    left, right = (
        strained_spark.range(90).selectExpr(
            "nullif(id % 3 * id % 7, 5) AS key", f"id % 50 AS {name}"
        )
        for name in "ab"
    )
    joined_df = tiled_join(left, right, "key", ("a", "b"), side=4)
    assert collect_rows(joined_df) == collect_rows(left.join(right, "key"))


def test_offset_lookup_handles_many_sparse_partition_ids(spark):
    start_offsets = {
        partition: partition % 997 for partition in (-5, 2**31 - 1, *range(0, 9000, 3))
    }
    record_keys = [(partition, 500) for partition in (-6, -5, 2**31 - 1, *range(9100))]
    records = make_dataframe(spark, record_keys, RECORD_KEY_SCHEMA).repartition(2)
    result = records.select(
        "src_partition",
        lookup_partition_offset(start_offsets),
        is_at_or_after_offsets(start_offsets),
    )
    assert collect_rows(result) == sorted(
        (p, start_offsets.get(p), start_offsets.get(p, 0) <= 500)
        for p, _ in record_keys
    )


def test_per_partition_offset_filters_are_pushed_down(spark, tmp_path):
    def get_pushed_filters(df):
        return " ".join(
            re.findall(r"PushedFilters: \[(.*?)\], Read", get_physical_plan(df))
        )

    session = spark.newSession()
    session.conf.set("spark.sql.maxMetadataStringLength", "5000")
    write_rows(tmp_path, [(0, 9000), (1, 5), (2, 0)], RECORD_KEY_SCHEMA)
    stored_df = session.read.parquet(str(tmp_path))
    incoming_df = make_dataframe(
        session, [(0, 9000), (0, 9100), (1, 5)], RECORD_KEY_SCHEMA
    )
    dedup_filters = get_pushed_filters(exclude_stored_records(incoming_df, stored_df))
    assert (
        "GreaterThanOrEqual(src_offset,9000)" in dedup_filters
        and "Equal(src_offset,5)" in dedup_filters
    )
    start_filters = get_pushed_filters(
        stored_df.where(is_at_or_after_offsets({0: 9001, 1: 6}))
    )
    assert (
        "(src_offset,9001)" in start_filters
        and "GreaterThan(src_partition,1)" in start_filters
    )
