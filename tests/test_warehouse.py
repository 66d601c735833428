import pytest

from postflow.jobs.warehouse import Warehouse
from postflow.operators.cleaning import clean_events
from postflow.plans import loads
from postflow.schema import RAW_EVENT_SCHEMA
from tests.comparison import assert_same_rows, query_rows, collect_rows
from tests.failures import FAILURE_MESSAGE, fail_after_append
from tests.samples import make_dataframe, raw_event

FACTS_SQL = """
    SELECT ingested_at, src_partition, src_offset, unique_id, follower_count,
           if(origin = 'archive', 1, 2) AS load_id, poster_name, category,
           coalesce(list_sort(list_distinct(list_transform(
               string_split(tag_list, ','), lambda piece: nullif(lower(trim(piece, ' ')), '')
           ))), [])
    FROM cleaned
    WHERE origin IN ('archive', 'topic')
    QUALIFY row_number() OVER (PARTITION BY src_partition, src_offset ORDER BY load_id) = 1
"""


def test_load_creates_one_fact_per_event_and_one_key_per_dimension_value(
    strained_spark, odd_dir
):
    result = loads.warehouse_incremental_load(strained_spark, odd_dir).toArrow()
    without_keys = result.drop_columns(["profile_key", "category_key", "tag_keys"])
    assert_same_rows(collect_rows(without_keys), query_rows(odd_dir, FACTS_SQL))
    facts = result.to_pylist()
    for pairs in (
        {(fact["profile_key"], fact["poster_name"]) for fact in facts},
        {(fact["category_key"], fact["category"]) for fact in facts},
        {
            pair
            for fact in facts
            for pair in zip(fact["tag_keys"], fact["tags"], strict=True)
        },
    ):
        assert all(key is None if value is None else key > 0 for key, value in pairs)
        assert [len(set(column)) for column in zip(*pairs)] == [len(pairs)] * 2


def test_load_evaluates_events_once_and_does_not_read_existing_event_tags(
    spark, tmp_path
):
    n_computed = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            n_computed.add(batch.num_rows)
            yield batch

    warehouse = Warehouse(spark, str(tmp_path))
    warehouse.event_tags.read = lambda: pytest.fail(
        "the tags of earlier events were read"
    )
    for load_id, offsets in ((1, (0, 2)), (2, (1, 2, 3))):
        events = clean_events(
            make_dataframe(spark, map(raw_event, offsets), RAW_EVENT_SCHEMA)
        )
        n_computed.value = 0
        warehouse.load(events.mapInArrow(count_rows, events.schema), load_id)
        assert n_computed.value == len(offsets)
    del warehouse.event_tags.read
    assert collect_rows(warehouse.events().select("src_offset", "load_id", "tags")) == [
        (offset, load_id, ["city", "food"])
        for offset, load_id in enumerate((1, 2, 1, 2))
    ]


def test_surrogate_keys_skip_nulls_and_are_assigned_per_dimension(spark, tmp_path):
    rows = [
        raw_event(0, poster_name=None, category=None, tag_list=None),
        raw_event(1, poster_name="", category="x", tag_list=" ,,"),
        raw_event(2, poster_name="x", category=None, tag_list="x, X,b,a"),
    ]
    events = clean_events(make_dataframe(spark, rows * 2, RAW_EVENT_SCHEMA))
    warehouse = Warehouse(spark, str(tmp_path))
    for load_id, end_offset in enumerate((0, 1, 3)):
        warehouse.load(events.where(f"src_offset < {end_offset}"), load_id)
    columns = (
        "load_id",
        "profile_key",
        "poster_name",
        "category_key",
        "category",
        "tags",
        "tag_keys",
    )
    assert collect_rows(warehouse.events().select("src_offset", *columns)) == [
        (0, 1, None, None, None, None, [], []),
        (1, 2, 1, "", 1, "x", [], []),
        (2, 2, 2, "x", None, None, ["a", "b", "x"], [1, 2, 3]),
    ]


def test_retry_completes_failed_load_and_preserves_surrogate_keys(spark, tmp_path):
    rows = [
        raw_event(0, poster_name="m", tag_list="x,m"),
        raw_event(1, poster_name="a", tag_list="a,X"),
    ]
    events = clean_events(make_dataframe(spark, rows, RAW_EVENT_SCHEMA))
    warehouse = Warehouse(spark, str(tmp_path))
    failing_warehouse = Warehouse(spark, str(tmp_path))
    warehouse.load(events.where("src_offset = 0"), 1)
    fail_after_append(failing_warehouse.event_tags)
    with pytest.raises(RuntimeError, match=FAILURE_MESSAGE):
        failing_warehouse.load(events, 2)
    for load_id in (2, 3):
        warehouse.load(events, load_id)
    warehouse.create_views()
    joined = spark.sql("""
        SELECT load_id, profile_key, poster_name, category_key, tag_key, tag
        FROM event_facts JOIN profiles USING (profile_key) JOIN categories USING (category_key)
        JOIN event_tags USING (src_partition, src_offset) JOIN tags USING (tag_key)""")
    assert collect_rows(joined) == [
        (1, 1, "m", 1, 1, "m"),
        (1, 1, "m", 1, 2, "x"),
        (2, 2, "a", 1, 2, "x"),
        (2, 2, "a", 1, 3, "a"),
    ]
