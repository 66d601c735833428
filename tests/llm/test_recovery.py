"""Test that task retries do not change results.

Each batch function fails once, after processing all of its input.
"""

from functools import wraps

import pytest
from pyspark import TaskContext

import corpus_pipeline
from postflow.llm import plans, tasks
from postflow.llm.kneser_ney import LanguageModel
from tests.comparison import assert_same_rows, collect_rows
from tests.llm.corpora import create_documents_df
from tests.llm.test_kneser_ney import (
    ReferenceKneserNeyModel,
    generate_texts,
    collect_scores,
)


@pytest.fixture
def lose_first_attempts(monkeypatch, tmp_path):
    """Once called, steps die at the end of their first attempt. Each leaves a mark of that."""
    original_decorator = tasks._returning_memory
    marker_dir = tmp_path / "lost"
    marker_dir.mkdir()

    def fail_first_attempt(func):
        @wraps(func)
        def wrapper(batches):
            yield from func(batches)
            task_context = TaskContext.get()
            if task_context.attemptNumber() == 0:
                (marker_dir / str(task_context.taskAttemptId())).touch()
                raise RuntimeError("this attempt is lost")

        return original_decorator(wrapper)

    yield lambda: monkeypatch.setattr(tasks, "_returning_memory", fail_first_attempt)
    assert any(marker_dir.iterdir())


def test_language_model_does_not_double_count_on_retry(
    crowded_spark, tmp_path, lose_first_attempts
):
    texts = generate_texts(3, 120)
    documents_df = create_documents_df(crowded_spark, enumerate(texts))
    reference = ReferenceKneserNeyModel(texts, 3)
    lose_first_attempts()
    model = LanguageModel.train(documents_df, str(tmp_path / "model"))
    assert model.words.total == reference.words.total()
    assert_same_rows(
        collect_scores(model, documents_df),
        [(text, *reference.scores(text)) for text in texts],
    )


@pytest.mark.parametrize(
    "plan", [corpus_pipeline.run, plans.approximate_neighbours, plans.token_round_trip]
)
def test_plan_returns_same_rows_on_retry(
    spark, small_sample_dir, lose_first_attempts, plan
):
    expected = collect_rows(plan(spark, small_sample_dir))
    lose_first_attempts()
    assert expected and collect_rows(plan(spark, small_sample_dir)) == expected
