"""Tests for the quality classifier. The high- and low-quality texts are synthetic."""

import math
import random
from statistics import fmean
from zlib import crc32

import numpy as np
import pytest

from postflow.llm import plans, svm
from postflow.llm.quality import QualityModel, extract_features, sample_examples
from tests.comparison import get_physical_plan, collect_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_words,
    read_table_rows,
)
from tests.samples import make_dataframe

LABELS_SCHEMA = "doc_id bigint, label int"


def generate_text(seed):
    words = generate_words(random.Random(seed), 60)
    return (
        " ".join(words) if seed % 4 else " ".join(f"{word.upper()}!!" for word in words)
    )


def test_log_count_ratios_use_smoothed_per_class_frequencies():
    examples = [np.array([0, 1]), np.array([0]), np.array([1, 2])]
    ratios = svm.log_count_ratios(examples, np.array([True, True, False]), 4)
    assert ratios == pytest.approx(
        [math.log(3 / 6 * 5), math.log(2 / 6 * 5 / 2), math.log(5 / 12), 0]
    )


def test_coordinate_descent_minimizes_regularized_hinge_loss():
    def loss(params):
        margins = np.where(labels, 1, -1) * (features @ params[:-1] + params[-1])
        return params @ params / 2 + 0.5 * np.maximum(1 - margins, 0).sum()

    rng = np.random.default_rng(0)
    feature_mask = rng.random((80, 4)) < 0.5
    ratios = rng.normal(size=4)
    labels = feature_mask[:, 0] ^ (rng.random(80) < 0.2)
    features = (
        feature_mask
        * ratios
        / np.maximum(np.linalg.norm(feature_mask * ratios, axis=1), 1e-9)[:, None]
    )
    examples = [np.flatnonzero(row) for row in feature_mask]
    weights, intercept = svm.dual_coordinate_descent(
        examples, labels, ratios, 0.5, tolerance=1e-7
    )
    solution = np.append(weights / ratios, intercept)
    assert all(
        loss(solution) <= loss(solution + step) + 1e-5
        for step in rng.normal(0, 0.003, (500, 5))
    )


def test_fit_sigmoid_recovers_slope_and_intercept():
    rng = np.random.default_rng(1)
    margins = rng.normal(size=20_000)
    labels = rng.random(20_000) < svm.sigmoid(3 * margins - 1)
    assert svm.fit_sigmoid(margins, labels) == pytest.approx((3, -1), abs=0.15)


def test_features_cover_full_text_without_crossing_document_boundaries():
    texts = [
        (text or "").encode()
        for text in [*EDGE_CASE_TEXTS, "a b " * 50_000 + "end", "end a"]
    ]
    for text, features in zip(texts, extract_features(texts), strict=True):
        assert features.tolist() == extract_features([text])[0].tolist()
    assert set(extract_features([b"end"])[0]) < set(extract_features(texts)[-2])


def test_edge_case_scores_depend_only_on_text(spark):
    rows = [(i, generate_text(i)) for i in range(120)] + [
        (None, text) for text in EDGE_CASE_TEXTS
    ]
    rows += [
        (1, generate_text(1)),
        (500, None),
        (501, " ".join([generate_text(1)] * 3000)),
    ]
    labels = [(i, int(i % 4 > 0)) for i in range(80)] + [
        (None, 1),
        (81, None),
        (82, 7),
        (500, 0),
    ]
    documents_df = create_documents_df(
        spark, rows, "score", "label", "rank", "is_good", "features"
    )
    model = QualityModel.train(
        documents_df, make_dataframe(spark, labels * 2, LABELS_SCHEMA)
    )
    scored_df = model.score(documents_df)
    assert (
        scored_df.columns == documents_df.columns
        and "Exchange" not in get_physical_plan(scored_df)
    )
    results = collect_rows(scored_df.select("doc_id", "text", "score"))
    assert len(results) == len(rows) and all(0 <= score <= 1 for *_, score in results)
    assert all(
        (score > 0.5) == (doc_id % 4 > 0)
        for doc_id, text, score in results
        if doc_id and text
    )
    assert len({score for _, text, score in results if not (text or "").strip()}) == 1
    assert model.score(create_documents_df(spark, [])).collect() == []


def test_sampling_respects_limits_regardless_of_partitioning(spark):
    def collect_sample(df, *limits):
        return collect_rows(
            sample_examples(df, labels_df, *limits).select("draw", "features")
        )

    documents_df = create_documents_df(
        spark, [(i, generate_text(i)) for i in range(200)]
    )
    labels_df = make_dataframe(
        spark, [(i, i % 2) for i in range(5000)] + [(3, 0)], LABELS_SCHEMA
    )
    assert len(collect_sample(documents_df, 500, 10**6)) == 199
    row_limited = collect_sample(documents_df, 30, 10**6)
    feature_limited = collect_sample(documents_df.repartition(5), 30, 1000)
    assert (
        len(row_limited) == 30
        and feature_limited == row_limited[: len(feature_limited)]
    )
    assert 800 < sum(len(features) for _, features in feature_limited) <= 1000


@pytest.mark.parametrize(
    ("labels", "side"), [([], 0), ([(1, 1), (2, 1)], 1), ([(1, 0)], -1)]
)
def test_scores_follow_class_prior_with_few_or_no_labels(spark, labels, side):
    documents_df = create_documents_df(spark, [(i, generate_text(i)) for i in (1, 2)])
    model = QualityModel.train(
        documents_df, make_dataframe(spark, labels, LABELS_SCHEMA)
    )
    assert (
        np.sign(model.scores([b"", generate_text(3).encode()]) - 0.5).tolist()
        == [side] * 2
    )


def test_plan_predicts_held_out_labels_without_leakage(spark, sample_dir, tmp_path):
    labels = dict(read_table_rows(sample_dir, "labels", "doc_id", "quality"))
    rows = collect_rows(plans.quality_scores(spark, sample_dir))
    assert [row[:1] for row in rows] == read_table_rows(
        sample_dir, "documents", "doc_id"
    )
    assert all(
        held_out == (crc32(str(doc_id).encode()) % 5 == 0)
        for doc_id, held_out, *_ in rows
    )
    assert all(predicted == (score >= 0.3) for *_, score, predicted in rows)
    predictions = {
        doc_id: predicted
        for doc_id, held_out, _, predicted in rows
        if held_out and doc_id in labels
    }
    for label in (0, 1):
        assert (
            fmean(
                predictions[doc_id] == label
                for doc_id in predictions
                if labels[doc_id] == label
            )
            >= 0.9
        )

    flipped_labels = [
        (doc_id, label ^ (doc_id in predictions)) for doc_id, label in labels.items()
    ]
    make_dataframe(spark, flipped_labels, "doc_id bigint, quality int").write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    (tmp_path / "documents.parquet").symlink_to(f"{sample_dir}/documents.parquet")
    assert collect_rows(plans.quality_scores(spark, str(tmp_path))) == rows
