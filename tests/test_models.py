"""Tests for the models on held-out posts and weeks, and on edge-case rows."""

import math
from collections import Counter, defaultdict
from datetime import date, timedelta
from statistics import fmean

import numpy as np
import pytest

from postflow.functions.periods import utc_midnight
from postflow.models.classifier import CategoryClassifier
from postflow.models.followers import FollowerEstimator, with_description_length
from postflow.models.forecast import forecast_volume
from postflow.models.recommendations import PRIOR_USES, recommend_profiles
from postflow.models.segments import segment_profiles
from postflow.operators.cleaning import clean_events
from postflow.plans import learning
from postflow.plans.inputs import InputTables
from postflow.schema import EVENT_SCHEMA, RAW_EVENT_SCHEMA
from tests.comparison import assert_same_rows, query_rows, collect_rows, collect_values
from tests.samples import make_dataframe, make_post, raw_event

ORIGIN_DATE = date(2024, 11, 25)


def make_cleaned_posts(spark, *overrides):
    return clean_events(
        make_dataframe(
            spark, [make_post(**fields) for fields in overrides], EVENT_SCHEMA
        )
    )


def test_classifier_meets_accuracy_threshold_on_holdout_posts(spark, sample_dir):
    rows = collect_rows(learning.category_classifier(spark, sample_dir))
    assert (
        fmean(
            category == prediction
            for _, category, prediction in rows
            if category is not None
        )
        >= 0.7
    )


def test_classifier_deterministically_assigns_known_category_to_every_holdout_post(
    spark, strained_spark, odd_dir
):
    rows = collect_rows(learning.category_classifier(spark, odd_dir))
    posts = query_rows(
        odd_dir, "SELECT unique_id, category, ingested_at FROM archived_posts"
    )
    training_end = utc_midnight(learning.TRAINING_END)
    assert [row[:2] for row in rows] == [
        row[:2] for row in posts if row[2] >= training_end
    ]
    assert {row[2] for row in rows} <= {
        row[1] for row in posts if row[2] < training_end
    } - {None}
    assert collect_rows(learning.category_classifier(strained_spark, odd_dir)) == rows


def test_saved_classifier_predicts_without_retraining(spark, tmp_path):
    training_examples = [
        {"category": "pets", "title": "Cat"},
        {"category": "", "title": "Ёлка"},
    ]
    CategoryClassifier.train(make_cleaned_posts(spark, *training_examples)).save(
        f"{tmp_path}/model"
    )
    trailing_keyword_post = {"unique_id": "a", "description": "word " * 10_000 + "CAT"}
    test_df = make_cleaned_posts(
        spark, trailing_keyword_post, {"unique_id": "b", "title": "ёлка"}
    )
    predictions = CategoryClassifier.load(f"{tmp_path}/model").predict(test_df)
    assert collect_rows(predictions.select("unique_id", "predicted_category")) == [
        ("a", "pets"),
        ("b", ""),
    ]


def test_models_train_on_single_post(spark):
    train_df = make_cleaned_posts(spark, {"follower_count": "999"})
    all_null_df = make_cleaned_posts(spark, dict.fromkeys(make_post()))
    category_predictions = CategoryClassifier.train(train_df).predict(all_null_df)
    assert collect_values(category_predictions, "predicted_category") == ["travel"]
    estimator = FollowerEstimator.train(with_description_length(train_df))
    follower_predictions = estimator.predict(with_description_length(all_null_df))
    assert collect_values(follower_predictions, "predicted_log_followers") == [
        pytest.approx(3)
    ]


def test_follower_estimator_handles_all_zero_labels(spark):
    train_df = make_cleaned_posts(
        spark, {"follower_count": "0"}, {"follower_count": "0", "tag_list": "a"}
    )
    features_df = with_description_length(train_df)
    predictions = FollowerEstimator.train(features_df).predict(features_df)
    assert collect_values(predictions, "predicted_log_followers") == [0, 0]


@pytest.mark.parametrize(
    "plan", [learning.category_classifier, learning.follower_count_estimate]
)
def test_predictions_are_null_without_training_data(spark, odd_dir, plan):
    assert {row[2] for row in collect_rows(plan(spark, odd_dir, date(2000, 1, 1)))} == {
        None
    }


def test_follower_estimator_beats_mean_baseline(spark, large_sample_dir):
    [(mean,)] = query_rows(
        large_sample_dir,
        """SELECT avg(log10(follower_count + 1)) FROM archived_posts
           WHERE ingested_at < '2024-10-01'""",
    )
    rows = collect_rows(learning.follower_count_estimate(spark, large_sample_dir))
    actual, predicted = zip(*(row[1:] for row in rows if row[1] is not None))
    assert math.dist(actual, predicted) <= 0.8 * math.dist(actual, [mean] * len(actual))


def test_followers_are_estimated_for_holdout_posts_and_null_counts(spark, odd_dir):
    expected = query_rows(
        odd_dir,
        """SELECT unique_id, log10(follower_count::DOUBLE + 1) FROM archived_posts
           WHERE ingested_at >= '2024-10-01' OR follower_count IS NULL""",
    )
    rows = collect_rows(learning.follower_count_estimate(spark, odd_dir))
    assert_same_rows([row[:2] for row in rows], expected)
    assert all(0 <= row[2] < math.inf for row in rows)


@pytest.mark.parametrize("tables", ["sample_dir", "odd_dir"])
def test_segments_have_low_variance_and_exact_centroid_distances(
    spark, request, tables
):
    input_dir = request.getfixturevalue(tables)
    counts = defaultdict(Counter)
    for poster, category in query_rows(
        input_dir, "SELECT poster_name, category FROM archived_posts"
    ):
        if poster is not None and category is not None:
            counts[poster][category] += 1
    rows = collect_rows(learning.profile_segments(spark, input_dir))
    post_totals = [
        (poster, by_category.total())
        for poster, by_category in counts.items()
        if by_category.total() >= 3
    ]
    assert [row[:2] for row in rows] == post_totals

    categories = sorted(set().union(*counts.values()))
    category_shares = np.array(
        [[counts[poster][name] / n for name in categories] for poster, n in post_totals]
    )
    segments = np.array([row[2] for row in rows])
    centroids = np.array(
        [category_shares[segments == segment].mean(axis=0) for segment in segments]
    )
    squared_distances = ((category_shares - centroids) ** 2).sum(axis=1)
    assert set(segments) <= set(range(8))
    assert [row[3] for row in rows] == pytest.approx(squared_distances, abs=1e-12)
    assert (
        squared_distances.sum()
        <= 0.65 * ((category_shares - category_shares.mean(axis=0)) ** 2).sum()
    )


def test_segments_are_independent_of_partitioning(spark, strained_spark, odd_dir):
    first, second = (
        learning.profile_segments(s, odd_dir) for s in (spark, strained_spark)
    )
    assert_same_rows(collect_rows(first), collect_rows(second))


def test_identical_category_distributions_share_segment(spark):
    posts = make_cleaned_posts(spark, *({"poster_name": name} for name in "aaabbbbc"))
    assert collect_rows(segment_profiles(posts)) == [("a", 3, 0, 0.0), ("b", 4, 0, 0.0)]


def test_rare_categories_separate_segments_at_high_cardinality(spark):
    common_posts = [
        {"poster_name": f"{n}-{m}", "category": f"c{n}"}
        for n in range(70)
        for m in range(6)
    ]
    rare_posts = [
        {"poster_name": f"p{n}", "category": f"rare{n % 8}"} for n in range(40)
    ] * 3
    rows = collect_rows(
        segment_profiles(make_cleaned_posts(spark, *common_posts, *rare_posts))
    )
    assert Counter(row[2:] for row in rows) == {
        (segment, 0.0): 5 for segment in range(8)
    }


def test_follower_estimator_trains_until_convergence(spark, sample_dir):
    estimator = FollowerEstimator.train(
        with_description_length(InputTables(spark, sample_dir).posts())
    )
    *_, previous_loss, final_loss = estimator.model.stages[-1].summary.objectiveHistory
    assert previous_loss - final_loss < 1e-5 * final_loss


def test_classifier_keeps_feature_count_or_rejects_too_many_categories(spark):
    posts = make_cleaned_posts(
        spark, *({"category": f"c{n}", "title": f"w{n}"} for n in range(200))
    )
    classifier = CategoryClassifier.train(posts, n_features=512, max_weights=200 * 512)
    assert classifier.model.stages[0].getNumFeatures() == 512
    with pytest.raises(ValueError, match="over 199 categories"):
        CategoryClassifier.train(posts, n_features=512, max_weights=200 * 512 - 1)


def test_forecast_is_no_worse_than_recent_mean_baseline(spark, large_sample_dir):
    counts = query_rows(
        large_sample_dir,
        """SELECT category, date_trunc('week', ingested_at)::DATE, count(*)
           FROM archived_events WHERE category IS NOT NULL GROUP BY ALL""",
    )
    weekly_counts = Counter(
        {(category, week): n_events for category, week, n_events in counts}
    )
    known_categories = sorted(
        {category for category, week in weekly_counts if week < ORIGIN_DATE}
    )
    weeks = [ORIGIN_DATE + timedelta(weeks=offset) for offset in range(-8, 4)]
    rows = collect_rows(learning.category_volume_forecast(spark, large_sample_dir))
    assert [row[:3] for row in rows] == [
        (c, w, weekly_counts[c, w]) for c in known_categories for w in weeks[8:]
    ]
    baseline = {
        category: fmean(weekly_counts[category, week] for week in weeks[:8])
        for category in known_categories
    }
    forecast_error = sum(abs(forecast - n_events) for _, _, n_events, forecast in rows)
    assert forecast_error <= sum(
        abs(baseline[category] - n_events) for category, _, n_events, _ in rows
    )


def test_future_events_do_not_leak_into_forecast(strained_spark, odd_dir):
    events = InputTables(strained_spark, odd_dir).events()
    past_events = events.where(events.ingested_at < utc_midnight(ORIGIN_DATE))
    full_forecast, past_only_forecast = (
        collect_rows(forecast_volume(df, ORIGIN_DATE).drop("n_events"))
        for df in (events, past_events)
    )
    assert_same_rows(full_forecast, past_only_forecast)
    assert full_forecast and all(0 <= row[2] < math.inf for row in full_forecast)


def test_forecast_uses_mean_for_short_history(spark):
    rows = [
        raw_event(offset, utc_midnight(ORIGIN_DATE) - timedelta(days=1))
        for offset in range(16)
    ]
    result = forecast_volume(make_dataframe(spark, rows, RAW_EVENT_SCHEMA), ORIGIN_DATE)
    assert collect_values(result, "forecast") == [2.0] * 4


def test_recommendations_match_brute_force_search(strained_spark, odd_dir):
    tag_counts = defaultdict(Counter)
    for poster, tag in query_rows(odd_dir, "SELECT poster_name, tag FROM post_tags"):
        if poster is not None:
            tag_counts[poster][tag] += 1
    n_users = Counter(tag for poster_tags in tag_counts.values() for tag in poster_tags)

    def compute_affinity(poster, tag):
        return tag_counts[poster][tag] / (tag_counts[poster].total() + PRIOR_USES)

    def find_best_tag_match(poster, other):
        shared_tags = tag_counts[poster].keys() & tag_counts[other].keys()
        weights = {
            tag: compute_affinity(other, tag) / math.sqrt(n_users[tag])
            for tag in shared_tags
        }
        return max(
            (
                (compute_affinity(poster, tag) * weights[tag], tag)
                for tag in shared_tags
            ),
            default=None,
        )

    expected = []
    for poster in tag_counts:
        candidates = [
            other
            for other in sorted(tag_counts)
            if other != poster and find_best_tag_match(poster, other)
        ]
        top_candidates = sorted(
            candidates, key=lambda other: -find_best_tag_match(poster, other)[0]
        )[:5]
        expected += [
            (poster, rank, other, *find_best_tag_match(poster, other))
            for rank, other in enumerate(top_candidates, 1)
        ]
    result = learning.personal_profile_recommendations(strained_spark, odd_dir)
    assert_same_rows(collect_rows(result), expected)


def test_recommendations_beat_popularity_baseline_on_holdout_tag_overlap(
    spark, sample_dir
):
    training_end = utc_midnight(date(2024, 5, 1))
    holdout_tags = defaultdict(set)
    popularity = Counter()
    for poster, tag, ingested_at in query_rows(
        sample_dir, "SELECT poster_name, tag, ingested_at FROM post_tags"
    ):
        if ingested_at >= training_end:
            holdout_tags[poster].add(tag)
        elif poster is not None:
            popularity[poster] += 1

    def jaccard(a, b):
        return len(holdout_tags[a] & holdout_tags[b]) / max(
            len(holdout_tags[a] | holdout_tags[b]), 1
        )

    posts = InputTables(spark, sample_dir).posts()
    recommendations = recommend_profiles(posts.where(posts.ingested_at < training_end))
    recommended_pairs = collect_rows(
        recommendations.select("poster_name", "recommended_profile")
    )
    baseline_pairs = [
        (a, b)
        for a, _ in recommended_pairs
        for b, _ in popularity.most_common(5)
        if a != b
    ]
    assert fmean(jaccard(*pair) for pair in recommended_pairs) > fmean(
        jaccard(*pair) for pair in baseline_pairs
    )
