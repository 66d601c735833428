import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from postflow.llm import line_dedup, plans
from postflow.llm.line_dedup import deduplicate_lines
from postflow.llm.neighbourhoods import segment_keys, variant_keys, within_edit_distance
from postflow.llm.words import split_words
from tests.comparison import assert_same_rows, collect_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    apply_random_edits,
    generate_words,
    read_table_rows,
)


def edit_distance(source, target):
    row = list(range(len(target) + 1))
    for i, source_token in enumerate(source, 1):
        prev_row, row = row, [i]
        for j, target_token in enumerate(target):
            row.append(
                min(
                    prev_row[j] + (source_token != target_token),
                    prev_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
    return row[-1]


def reference_deduplicate_lines(rows, max_edits, min_words):
    seen, long_lines = set(), []
    for doc_id, text in sorted(rows):
        lines, removed_indices = (text or "").encode().split(b"\n"), []
        for i, line in enumerate(map(bytes.strip, lines)):
            words = line.split()
            if line in seen:
                removed_indices.append(i)
            elif len(words) >= min_words:
                candidates = (
                    other
                    for other in long_lines
                    if abs(len(other) - len(words)) <= max_edits
                )
                if any(
                    edit_distance(words, other) <= max_edits for other in candidates
                ):
                    removed_indices.append(i)
                long_lines.append(words)
            seen |= {line} - {b""}
        deduped_text = b"\n".join(
            line for i, line in enumerate(lines) if i not in removed_indices
        )
        yield doc_id, text and deduped_text.decode(), sum(
            bool(line.strip()) for line in lines
        ), removed_indices


def generate_rows():
    rng = random.Random(3)
    base_lines = [generate_words(rng, rng.randrange(4, 36), 30) for _ in range(25)]
    base_lines += [base_lines[0]] * 12
    lines = (
        " ".join(apply_random_edits(rng, rng.choice(base_lines), rng.randrange(4)))
        for _ in range(360)
    )
    texts = [
        "\n".join(group)
        for group in zip(lines, lines, lines, ["", " \r", "short"] * 40)
    ]
    rows = list(enumerate(texts + EDGE_CASE_TEXTS * 2, -50))
    rng.shuffle(rows)
    return rows


@pytest.mark.parametrize(("max_edits", "min_words"), [(0, 8), (1, 8), (2, 6)])
def test_deduplication_matches_brute_force_reference(
    crowded_spark, max_edits, min_words
):
    rows = generate_rows()
    result_df = deduplicate_lines(
        create_documents_df(crowded_spark, rows), max_edits, min_words
    )
    assert_same_rows(
        collect_rows(result_df), reference_deduplicate_lines(rows, max_edits, min_words)
    )


@settings(max_examples=300, deadline=None)
@given(
    st.text("abc", min_size=4, max_size=36),
    st.integers(1, 2),
    st.integers(0, 3),
    st.randoms(),
)
def test_lines_share_variant_key_iff_within_edit_distance(
    letters, max_edits, n_edits, rng
):
    lines = [list(letters), apply_random_edits(rng, list(letters), n_edits)]
    is_near_duplicate = edit_distance(*lines) <= max_edits
    words = split_words([" ".join(line).encode() for line in lines])
    variants = [
        np.concatenate(list(variant_keys(word_hashes, max_edits)))
        for word_hashes in words.by_text()
    ]
    segments = segment_keys(
        words.hashes, words.offsets[:-1], words.offsets[1:], max_edits
    )
    assert (
        np.isin(*variants).any()
        == within_edit_distance(*lines, max_edits)
        == is_near_duplicate
    )
    assert np.isin(*segments).any() or not is_near_duplicate


def test_variant_key_collision_does_not_remove_dissimilar_lines(spark, monkeypatch):
    def colliding_variant_keys(words, n_edits):
        yield words[:1]

    monkeypatch.setattr(line_dedup, "variant_keys", colliding_variant_keys)
    rows = [(1, "a b c d e f g h"), (2, "a b c d w x y z"), (3, "a b c d e f g z")]
    result_df = deduplicate_lines(create_documents_df(spark, rows))
    assert collect_rows(result_df.select("doc_id", "removed_lines")) == [
        (1, []),
        (2, []),
        (3, [0]),
    ]


def test_handles_null_and_duplicate_ids_long_lines_and_conflicting_columns(spark):
    long_line = " ".join(f"w{n}" for n in range(60_000))
    rows = [(None, "a\nb\nc"), (7, "a\na"), (7, "a\na"), (7, "b"), (8, long_line)]
    rows += [(9, f"{long_line} more\nown"), (None, None)]
    conflicting_cols = (
        "id",
        "version",
        "line",
        "lines",
        "kept",
        "rank",
        "with.dot",
        "n_lines",
    )
    result_df = deduplicate_lines(create_documents_df(spark, rows, *conflicting_cols))
    assert result_df.columns == ["doc_id", "text", *conflicting_cols, "removed_lines"]
    assert [(*row[:2], *row[-3:]) for row in collect_rows(result_df)] == [
        (7, "a", "extra", 2, [1]),
        (7, "a", "extra", 2, [1]),
        (7, "b", "extra", 1, []),
        (8, long_line, "extra", 1, []),
        (9, "own", "extra", 2, [0]),
        (None, "c", "extra", 3, [0, 1]),
        (None, None, "extra", 0, []),
    ]


def test_empty_input_returns_no_rows(spark):
    assert deduplicate_lines(create_documents_df(spark, [])).collect() == []


def test_plan_removes_duplicates_and_retains_most_distinct_lines(spark, sample_dir):
    def get_nonblank_lines(rows):
        return [
            line.strip()
            for _, text in rows
            for line in text.split("\n")
            if line.strip()
        ]

    input_rows = read_table_rows(sample_dir, "documents", "doc_id", "text")
    output_rows = collect_rows(
        plans.deduplicated_lines(spark, sample_dir).select("doc_id", "text")
    )
    assert [doc_id for doc_id, _ in output_rows] == [doc_id for doc_id, _ in input_rows]
    output_lines = get_nonblank_lines(output_rows)
    distinct_lines = set(get_nonblank_lines(input_rows))
    assert set(output_lines) < distinct_lines and 0.95 * len(distinct_lines) < len(
        output_lines
    ) == len(set(output_lines))
