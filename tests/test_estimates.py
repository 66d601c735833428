"""Tests that estimates stay within their error bounds, even when sketch capacity is exceeded."""

from bisect import bisect_left, bisect_right

import pytest
from pyspark.sql import functions as F

from postflow.plans import live, reports
from postflow.schema import RAW_EVENT_SCHEMA
from tests.comparison import query_rows, collect_rows
from tests.samples import SCHEMAS, make_dataframe, raw_event, write_rows


@pytest.fixture(scope="module")
def long_tail_dir(spark, tmp_path_factory):
    """Write a dataset whose profile, follower count and tag cardinalities exceed sketch capacity."""
    output_dir = tmp_path_factory.mktemp("long-tail")
    column_exprs = {
        "unique_id": "string(src_offset)",
        "ingested_at": "ingested_at + make_interval(0, int(src_offset % 3))",
        "poster_name": "string(src_offset % 50000)",
        "follower_count": "string(bigint(pow(pmod(hash(src_offset), 100000), 2)))",
        "tag_list": "concat_ws(',', 'rare' || src_offset, 3000 div (1 + src_offset % 3000))",
    }
    events = make_dataframe(spark, [raw_event(0)], RAW_EVENT_SCHEMA)
    events = events.withColumn(
        "src_offset", F.expr("explode(sequence(1L, 80000L))")
    ).repartition(4)
    events = events.withColumns(
        {name: F.expr(expr) for name, expr in column_exprs.items()}
    )
    events.write.parquet(f"{output_dir}/post_events.parquet")
    for table in SCHEMAS.keys() - {"post_events"}:
        write_rows(output_dir / f"{table}.parquet", [], SCHEMAS[table])
    return str(output_dir)


@pytest.fixture(params=["sample_dir", "odd_dir", "long_tail_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def is_close(estimate, exact):
    return abs(estimate - exact) <= max(2, 0.05 * exact)


def test_active_profiles(spark, data_dir):
    exact = query_rows(
        data_dir,
        """SELECT period, CASE WHEN period != 'all' THEN date_trunc(period, ingested_at)::DATE END,
                  category, count(DISTINCT poster_name)
           FROM (SELECT *, unnest(['month', 'year', 'all']) AS period FROM archived_events)
           WHERE category IS NOT NULL AND poster_name IS NOT NULL GROUP BY ALL""",
    )
    estimated = collect_rows(reports.approx_active_profiles(spark, data_dir))
    assert [row[:3] for row in estimated] == [row[:3] for row in exact]
    assert all(
        is_close(estimated_row[3], exact_row[3])
        for estimated_row, exact_row in zip(estimated, exact)
    )


def test_follower_quantiles(spark, data_dir):
    exact = query_rows(
        data_dir,
        """SELECT category, list(follower_count ORDER BY follower_count)
           FROM archived_posts WHERE follower_count IS NOT NULL GROUP BY ALL""",
    )
    estimated = collect_rows(reports.approx_follower_quantiles(spark, data_dir))
    assert [row[:2] for row in estimated] == [
        (category, len(values)) for category, values in exact
    ]
    for (_, _, *quantiles), (_, values) in zip(estimated, exact):
        assert quantiles == sorted(quantiles)
        for value, rank in zip(quantiles, (0.5, 0.9, 0.99)):
            assert value in values
            assert bisect_left(values, value) / len(values) <= rank + 0.005
            assert bisect_right(values, value) / len(values) >= rank - 0.005


def test_frequent_tags(spark, data_dir):
    exact = query_rows(
        data_dir,
        """SELECT date_trunc('year', ingested_at)::DATE AS year, tag, count(*),
                  (sum(count(*)) OVER (PARTITION BY year))::BIGINT
           FROM post_tags GROUP BY year, tag""",
    )
    rows = collect_rows(reports.approx_frequent_tags(spark, data_dir))
    estimated = {(year, tag): counts for year, tag, *counts in rows}
    assert len(estimated) == len(rows)
    for year, tag, n_posts, n_uses in exact:
        if (year, tag) in estimated:
            approx_posts, total = estimated.pop((year, tag))
            assert total == n_uses
            assert abs(approx_posts - n_posts) <= 0.001 * n_uses <= n_posts
        else:
            assert n_posts < 0.002 * n_uses
    assert not estimated


def test_daily_reach(spark, large_sample_dir):
    exact = query_rows(
        large_sample_dir,
        """SELECT ingested_at::DATE, count(*),
                  count(DISTINCT unique_id), count(DISTINCT poster_name)
           FROM live_events GROUP BY ALL""",
    )
    estimated = collect_rows(live.live_approx_daily_reach(spark, large_sample_dir))
    assert [row[:2] for row in estimated] == [row[:2] for row in exact]
    for estimated_row, exact_row in zip(estimated, exact):
        assert all(map(is_close, estimated_row[2:], exact_row[2:]))
