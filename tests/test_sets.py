"""Tests that compare frequent pairs and set similarity with brute-force results."""

from collections import Counter, defaultdict
from itertools import combinations
from random import Random

import pytest
from pyspark.sql.functions import spark_partition_id

from postflow.operators import minhash, similarity
from postflow.operators.cooccurrence import SHORT_BASKET_THRESHOLD, compute_pair_lifts
from postflow.operators.similarity import similar_sets
from postflow.plans import reports
from tests.comparison import assert_same_rows, query_rows, collect_rows, collect_values
from tests.samples import make_dataframe


def assert_finds_similar_pairs(result, members, threshold, min_size, recall):
    sets = defaultdict(set)
    for owner, item in members:
        sets[owner].add(item)
    expected_pairs = set()
    for a, b in combinations(
        sorted(owner for owner in sets if len(sets[owner]) >= min_size), 2
    ):
        intersection_size = len(sets[a] & sets[b])
        union_size = len(sets[a] | sets[b])
        if intersection_size / union_size >= threshold:
            expected_pairs.add(
                (a, b, intersection_size, intersection_size / union_size)
            )
    actual_pairs = collect_rows(result)
    assert len(actual_pairs) == len(set(actual_pairs))
    assert set(actual_pairs) <= expected_pairs
    assert len(actual_pairs) >= recall * len(expected_pairs) > 0


def test_pair_lifts_are_exact_for_short_long_and_duplicate_baskets(strained_spark):
    rng = Random(2)
    sizes = [0, 1, 2, 5, SHORT_BASKET_THRESHOLD, SHORT_BASKET_THRESHOLD + 1, 150]
    baskets = [rng.sample(range(400), size) for size in sizes * 4]
    baskets += [baskets[-1]] * 2 + [[0, 1, item] for item in range(2, 60)]
    item_counts = Counter(item for basket in baskets for item in basket)
    pair_counts = Counter(
        pair for basket in baskets for pair in combinations(sorted(basket), 2)
    )
    n_non_empty = sum(map(bool, baskets))
    expected = [
        (
            a,
            b,
            n,
            item_counts[a],
            item_counts[b],
            n * n_non_empty / (item_counts[a] * item_counts[b]),
        )
        for (a, b), n in pair_counts.items()
        if n >= 3
    ]
    df = make_dataframe(strained_spark, zip([*baskets, None]), "items array<int>")
    assert_same_rows(collect_rows(compute_pair_lifts(df, 3)), expected)


def test_finds_similar_sets_sharing_only_frequent_items(spark, monkeypatch):
    monkeypatch.setattr(similarity, "SMALL_BUCKET", 4)
    rng = Random(4)
    sets = [rng.sample(range(24), rng.randrange(3, 13)) for _ in range(300)]
    sets += [sets[0]] * 30 + [range(3000), range(900, 3500)]
    members = [(owner, item) for owner, items in enumerate(sets) for item in items]
    df = make_dataframe(spark, members + members[:50], "owner int, item int")
    assert_finds_similar_pairs(similar_sets(df, 0.5, 4), members, 0.5, 4, recall=0.97)


def test_identical_set_pairs_are_balanced_across_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    members = session.range(10_000).selectExpr("id div 5 AS owner", "id % 5 AS item")
    partition_counts = similar_sets(members, 0.5).groupBy(spark_partition_id()).count()
    n_pairs = collect_values(partition_counts, "count")
    assert (sum(n_pairs), len(n_pairs)) == (1_999_000, 8) and max(n_pairs) < 400_000


@pytest.mark.parametrize("tables", ["sample", "odd"])
def test_similar_profiles(
    spark, strained_spark, sample_dir, odd_dir, side_by_side, tables
):
    def check(tables):
        session, data_dir = (
            (spark, sample_dir) if tables == "sample" else (strained_spark, odd_dir)
        )
        profile_tags = query_rows(
            data_dir,
            "SELECT poster_name, tag FROM post_tags WHERE poster_name IS NOT NULL",
        )
        assert_finds_similar_pairs(
            reports.similar_profiles(session, data_dir), profile_tags, 0.5, 5, 0.95
        )

    side_by_side(check)


@pytest.mark.parametrize("n_sets", [0, 10**5, 10**10])
@pytest.mark.parametrize("threshold", [0.2, 0.5, 1.0])
def test_banding_meets_target_recall_for_any_set_count(n_sets, threshold):
    banding = minhash.Banding.choose(n_sets, threshold)
    assert banding.n_bands <= minhash.MAX_BANDS
    assert banding.recall(threshold) >= minhash.RECALL
