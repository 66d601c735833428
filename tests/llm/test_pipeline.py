"""Tests for the corpus pipeline. The injected duplicates and low-quality texts are synthetic."""

import pytest

import corpus_pipeline
from postflow.llm.storage import store
from tests.comparison import collect_rows, collect_values
from tests.llm.corpora import EDGE_CASE_TEXTS, create_documents_df, read_table_rows
from tests.samples import make_dataframe

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)


def test_stages_remove_low_quality_and_duplicate_text_and_preserve_clean_documents(
    spark, sample_dir
):
    high_quality_ids = {
        doc_id
        for doc_id, quality in read_table_rows(
            sample_dir, "labels", "doc_id", "quality"
        )
        if quality
    }
    sample_rows = read_table_rows(sample_dir, "documents", "doc_id", "text")
    words = max(
        (text.split() for doc_id, text in sample_rows if doc_id in high_quality_ids),
        key=len,
    )
    a, b, c, d = (" ".join(words[start : start + 100]) for start in range(0, 400, 100))
    texts = {
        1: f"{a}\n{b}",
        2: " | ".join(words[400:500]),
        3: f"{a}\n{b}",
        4: f"{c}\n{b} {words[0]}",
        5: f"{a} {b}",
        6: d,
    }
    documents_df = make_dataframe(
        spark,
        [(doc_id, text, "en", "web", len(text)) for doc_id, text in texts.items()],
        DOCUMENTS_SCHEMA,
    )
    doc_ids_by_stage = []
    for name, stage in corpus_pipeline.STAGES:
        cleaned_df = documents_df
        documents_df = store(stage(spark, documents_df, sample_dir), name).rows
        doc_ids_by_stage.append(collect_values(documents_df, "doc_id"))
    assert doc_ids_by_stage == [[1, 3, 4, 5, 6], [1, 4, 5, 6], [1, 4, 6], [1, 4, 6]]
    expected_texts = {1: texts[1], 4: c, 6: d}
    assert collect_rows(cleaned_df) == [
        (doc_id, text, "en", "web", len(text))
        for doc_id, text in expected_texts.items()
    ]


@pytest.mark.parametrize("name", dict(corpus_pipeline.STAGES))
def test_stage_handles_edge_cases_and_preserves_conflicting_columns(
    spark, sample_dir, name
):
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, "long text " * 50_000]),
        (None, "no id"),
        (3, "one"),
    ]
    conflicting_cols = "score", "n_lines", "removed_lines", "rank", "component_id"
    documents_df = create_documents_df(spark, rows, *conflicting_cols)
    result_df = dict(corpus_pipeline.STAGES)[name](spark, documents_df, sample_dir)
    output_rows = collect_rows(result_df)
    if name != "quality_classifier":
        assert {row[0] for row in output_rows} == {doc_id for doc_id, _ in rows}
    if name != "best_fit_packing":
        assert result_df.columns == documents_df.columns and set(output_rows) <= set(
            collect_rows(documents_df)
        )


def test_empty_input_returns_no_sequences(spark, tmp_path):
    for table, schema in (
        ("documents", DOCUMENTS_SCHEMA),
        ("labels", "doc_id bigint, quality int"),
    ):
        make_dataframe(spark, [], schema).write.parquet(f"{tmp_path}/{table}.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
