import random
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from postflow.llm import plans, shingles
from postflow.llm.definitions import load_sql_definition
from postflow.llm.jaccard_join import JaccardJoin
from postflow.llm.shingles import Similarity, find_similar_pairs_in_tile
from tests.comparison import assert_same_rows, collect_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_matches_statement,
    create_documents_df,
    apply_random_edits,
    generate_words,
)


def reference_shingles(text, n_words):
    words = (text or "").encode().lower().split()
    starts = range(max(len(words) - n_words + 1, 1) if words else 0)
    return {tuple(words[start : start + n_words]) for start in starts}


def reference_similar_pairs(shingle_sets, threshold_pct):
    for a, b in combinations(sorted(shingle_sets), 2):
        n_shared = len(shingle_sets[a] & shingle_sets[b])
        if n_shared and 100 * n_shared >= threshold_pct * len(
            shingle_sets[a] | shingle_sets[b]
        ):
            yield a, b, n_shared, len(shingle_sets[a] | shingle_sets[b])


def reference_components(doc_ids, edges):
    components = {doc_id: {doc_id} for doc_id in doc_ids}
    for a, b, *_ in edges:
        if components[a] is not components[b]:
            components |= dict.fromkeys(merged := components[a] | components[b], merged)
    return {doc_id: min(component) for doc_id, component in components.items()}


def generate_texts():
    """Generate a near-duplicate corpus keyed by document ID.

    Includes edits near the similarity threshold, a transitive chain of similar texts, a large
    cluster of near-duplicates, and texts that share a common passage.
    """
    rng, texts = random.Random(5), []
    for _ in range(40):
        original = generate_words(rng, rng.choice([6, 12, 30, 70, 150, 400]))
        texts += [
            apply_random_edits(rng, original, rng.randrange(len(original) // 40 + 2))
            for _ in range(4)
        ]
    for _ in range(30):
        texts.append(texts[-1] + generate_words(rng, len(texts[-1]) // 12 + 1))
    base_words = generate_words(rng, 150)
    passage = generate_words(rng, 80)
    texts += [apply_random_edits(rng, base_words, rng.randrange(6)) for _ in range(220)]
    texts += [passage + generate_words(rng, rng.randrange(30)) for _ in range(60)]
    texts = (
        [" ".join(words) for words in texts]
        + EDGE_CASE_TEXTS * 2
        + ["one  TWO", "a " * 99, "a " * 9]
    )
    rng.shuffle(texts)
    return dict(enumerate(texts, -100))


@pytest.mark.parametrize("similarity", [Similarity(3, 90), Similarity(5, 80)], ids=str)
def test_pairs_and_components_match_brute_force(crowded_spark, similarity):
    texts = generate_texts()
    shingle_sets = {
        doc_id: reference_shingles(text, similarity.n_words)
        for doc_id, text in texts.items()
    }
    edges = list(reference_similar_pairs(shingle_sets, similarity.percent))
    first_ids = {text: doc_id for doc_id, text in reversed(texts.items())}
    join = JaccardJoin(create_documents_df(crowded_spark, texts.items()), similarity)

    components = reference_components(texts, edges)
    assert_same_rows(
        collect_rows(join.components()),
        ((doc_id, len(shingle_sets[doc_id]), components[doc_id]) for doc_id in texts),
    )
    duplicates = {
        doc_id: first_ids[text]
        for doc_id, text in texts.items()
        if shingle_sets[doc_id] and first_ids[text] != doc_id
    }
    assert_same_rows(collect_rows(join.copies()), duplicates.items())
    assert_same_rows(
        collect_rows(join.pairs()),
        (edge for edge in edges if not duplicates.keys() & edge[:2]),
    )


@settings(max_examples=300, deadline=None)
@given(st.integers(1, 400), st.integers(30, 100), st.randoms())
def test_sets_at_threshold_share_enough_signatures(n_shared, threshold_pct, rng):
    similarity = Similarity(1, threshold_pct)
    n_differing = similarity.slack(n_shared)
    hashes = np.random.default_rng(rng.getrandbits(32)).integers(
        0, 1 << 64, 1400, np.uint64
    )
    offset = rng.randint(0, n_differing)
    shingle_sets = [
        np.sort(hashes[: offset + n_shared]),
        np.sort(hashes[offset : n_shared + n_differing]),
    ]
    assert list(find_similar_pairs_in_tile(shingle_sets, 2, similarity, False)) == [
        (0, 1, n_shared)
    ]
    assert any(
        np.count_nonzero(a.signatures != b.signatures)
        <= min(a.slack, b.slack)
        < len(a.signatures)
        for a in similarity.divisions(shingle_sets[0])
        for b in similarity.divisions(shingle_sets[1])
        if len(a.signatures) == len(b.signatures)
    )


def test_bitmaps_and_known_edges_prune_most_intersections(monkeypatch):
    rng = random.Random(1)
    similarity = Similarity()
    calls = []
    base_words = generate_words(rng, 300)
    texts = [apply_random_edits(rng, base_words, 1) for _ in range(100)] + [
        generate_words(rng, 300) for _ in range(100)
    ]
    shingle_sets = list(
        similarity.sets_of([" ".join(words).encode() for words in texts])
    )
    original_overlap = shingles.overlap
    monkeypatch.setattr(
        shingles, "overlap", lambda a, b: calls.append(1) or original_overlap(a, b)
    )
    assert (
        len(
            list(
                find_similar_pairs_in_tile(
                    shingle_sets, len(shingle_sets), similarity, True
                )
            )
        )
        == len(calls)
        == 99
    )


def test_handles_null_and_duplicate_ids_long_texts_and_column_name_collisions(spark):
    words = [f"w{n}" for n in range(100_000)]
    long_texts = [
        words,
        words[:-5000],
        words[:70_000] + [f"x{word}" for word in words[:30_000]],
    ]
    rows = [
        (None, "a b"),
        (None, "a b"),
        (1, "a b"),
        (1, "a b"),
        (2, "a b"),
        (2, "c"),
        (3, "C"),
    ]
    rows += [
        (4, None),
        (5, None),
        *((doc_id, " ".join(text)) for doc_id, text in enumerate(long_texts, 6)),
    ]
    colliding_columns = "rank", "component_id", "n_shingles", "digest", "with.dot"
    join = JaccardJoin(create_documents_df(spark, rows, *colliding_columns))
    components = collect_rows(join.components().select("doc_id", "component_id"))
    assert len(components) == len(rows)
    assert dict(components) == {
        1: 1,
        2: 1,
        3: 1,
        4: 4,
        5: 5,
        6: 6,
        7: 6,
        8: 8,
        None: None,
    }
    deduplicated_df = join.one_of_each_group()
    assert deduplicated_df.columns == ["doc_id", "text", *colliding_columns]
    assert [row[0] for row in collect_rows(deduplicated_df)] == [
        1,
        4,
        5,
        6,
        8,
        None,
        None,
    ]


def test_empty_input_returns_no_rows(spark):
    join = JaccardJoin(create_documents_df(spark, []))
    assert join.components().collect() == join.pairs().collect() == []


def test_plan_matches_sql_definition(spark, sample_dir):
    result_df = plans.near_duplicate_groups(spark, sample_dir)
    assert_matches_statement(
        result_df, sample_dir, load_sql_definition("near_duplicate_groups")
    )
