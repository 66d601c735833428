import math
import random
from collections import Counter, defaultdict
from zlib import crc32

import numpy as np
import pytest

from postflow.llm import plans
from postflow.llm.hash_arrays import HashArrays, MappedFolder
from postflow.llm.kneser_ney import (
    FALLBACK_DISCOUNTS,
    LanguageModel,
    estimate_discounts,
)
from tests.comparison import assert_same_rows, get_physical_plan, collect_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_words,
    read_table_rows,
)

START, END = "start", "end"


def tokenize(text):
    return [*(text or "").encode().lower().split(), END]


class ReferenceKneserNeyModel:
    """Dictionary-based reference implementation of interpolated modified Kneser-Ney smoothing."""

    def __init__(self, texts, order):
        self.order = order
        self.words = Counter(token for text in texts for token in tokenize(text))
        raw_counts = Counter(
            tuple(tokens[end - n : end])
            for tokens in ([START, *tokenize(text)] for text in texts)
            for end in range(2, len(tokens) + 1)
            for n in range(1, min(order, end) + 1)
        )
        counts = Counter(ngram[1:] for ngram in raw_counts if len(ngram) > 1)
        counts.update(
            {
                g: count
                for g, count in raw_counts.items()
                if len(g) == order or g[0] == START
            }
        )
        self.followers = defaultdict(dict)
        for ngram, count in counts.items():
            self.followers[ngram[:-1]][ngram[-1]] = count
        counts_of_counts = Counter(
            (len(ngram), count) for ngram, count in counts.items()
        )
        self.discounts = [
            (
                0,
                *estimate_discounts(
                    [counts_of_counts[n + 1, count] for count in (1, 2, 3, 4)]
                ),
            )
            for n in range(order)
        ]

    def probability(self, context, token):
        backoff_prob = (
            self.probability(context[1:], token)
            if context
            else 1 / (len(self.words) + 1)
        )
        next_counts = self.followers.get(context)
        discounts = self.discounts[len(context)]
        if not next_counts:
            return backoff_prob
        count = next_counts.get(token, 0)
        discount_mass = sum(discounts[min(n, 3)] for n in next_counts.values())
        return (count - discounts[min(count, 3)] + discount_mass * backoff_prob) / sum(
            next_counts.values()
        )

    def scores(self, text):
        padded = (START, *tokenize(text))
        tokens = tokenize(text)
        score = sum(
            math.log10(
                self.probability(padded[max(i - self.order + 1, 0) : i], padded[i])
            )
            for i in range(1, len(padded))
        )
        return *add_one_scores(self.words, text), score, 10 ** (-score / len(tokens))


def add_one_scores(word_counts, text):
    counts = [word_counts[token] for token in tokenize(text)]
    denominator = word_counts.total() + len(word_counts) + 1
    return (
        len(counts),
        sum(map(bool, counts)),
        sum(math.log10((n + 1) / denominator) for n in counts),
    )


def generate_texts(seed, n_texts):
    rng = random.Random(seed)
    return [
        " ".join(generate_words(rng, rng.randrange(40), 500)) for _ in range(n_texts)
    ]


def collect_scores(model, documents_df, **options):
    columns = "text", "n_tokens", "n_known", "base_score", "score", "perplexity"
    return collect_rows(model.score(documents_df, **options).select(*columns))


@pytest.mark.parametrize(("order", "crowded"), [(1, False), (3, True), (4, False)])
def test_scores_match_reference_model(spark, crowded_spark, tmp_path, order, crowded):
    session = crowded_spark if crowded else spark
    train_texts = generate_texts(1, 100) + EDGE_CASE_TEXTS + ["w1 w2 w3"] * 60
    eval_texts = (
        generate_texts(2, 15)
        + train_texts[:15]
        + EDGE_CASE_TEXTS
        + ["never seen W1 before"]
    )
    train_df = create_documents_df(
        session, ((None, text) for text in train_texts), "bucket", "block", "wave"
    )
    model = LanguageModel.train(train_df, str(tmp_path / "model"), order)
    reference = ReferenceKneserNeyModel(train_texts, order)
    assert_same_rows(
        collect_scores(model, create_documents_df(session, enumerate(eval_texts))),
        [(text, *reference.scores(text)) for text in eval_texts],
    )
    assert any(discounts[1:] != FALLBACK_DISCOUNTS for discounts in reference.discounts)
    for context in [(START,), (b"w1", b"w2"), (b"unknown", b"w1")]:
        total = sum(
            reference.probability(context[: order - 1], word)
            for word in [*reference.words, b"?"]
        )
        assert total == pytest.approx(1)


def test_estimates_discounts_from_counts_of_counts():
    assert estimate_discounts([100, 50, 20, 10]) == pytest.approx((0.5, 1.4, 2.0))
    assert (
        estimate_discounts([5, 0, 1, 1])
        == estimate_discounts([1, 1, 90, 1])
        == FALLBACK_DISCOUNTS
    )


def test_saved_model_scores_long_texts_with_and_without_copy_model(spark, tmp_path):
    texts = ["a b " * 300_000 + "last", "a b c"]
    model_dir = str(tmp_path / "my model")
    documents_df = create_documents_df(
        spark, enumerate(texts), "score", "result", "N_TOKENS"
    )
    model = LanguageModel.train(documents_df, model_dir)
    assert LanguageModel.load(spark, model_dir) == model
    assert collect_scores(model, documents_df, copy_model=True) == collect_scores(
        model, documents_df
    )
    scored_df = model.score(documents_df)
    assert collect_rows(scored_df.select("n_tokens", "result")) == [
        (4, "extra"),
        (600_002, "extra"),
    ]
    assert "Exchange" not in get_physical_plan(scored_df)
    with pytest.raises(FileExistsError):
        LanguageModel.train(documents_df, model_dir)


def test_empty_corpus_yields_empty_vocabulary(spark, tmp_path):
    model = LanguageModel.train(create_documents_df(spark, []), str(tmp_path / "model"))
    assert collect_scores(model, create_documents_df(spark, [(1, "a b")])) == [
        ("a b", 3, 0, 0.0, 0.0, 1.0)
    ]
    assert collect_scores(model, create_documents_df(spark, [])) == []


def test_hash_arrays_return_stored_counts_and_zero_for_missing_keys(tmp_path):
    rng = np.random.default_rng(0)
    table = HashArrays("table", bits=2, width=2)
    hashes, missing_hashes = rng.integers(0, 3 << 62, (2, 5000), np.uint64)
    counts = rng.integers(1, [[4], [1 << 50]], (2, 5000)).astype(np.uint64)
    for shard in range(4):
        shard_mask = hashes >> 62 == shard
        table.write(
            f"file:{tmp_path}", shard, hashes[shard_mask], counts[:, shard_mask]
        )
    files = MappedFolder(str(tmp_path))
    assert (table.find(files, np.tile(hashes, 2)) == np.tile(counts, 2)).all()
    assert not table.find(files, np.append(missing_hashes, ~missing_hashes)).any()


def test_plan_fits_training_split_and_beats_unigram_baseline_on_holdout(
    spark, sample_dir
):
    texts = dict(read_table_rows(sample_dir, "documents", "doc_id", "text"))
    held_out_ids = {doc_id for doc_id in texts if crc32(str(doc_id).encode()) % 7 == 2}
    word_counts = Counter(
        token
        for doc_id in texts.keys() - held_out_ids
        for token in tokenize(texts[doc_id])
    )
    rows = plans.language_model_scores(spark, sample_dir).collect()
    assert {row.train_tokens for row in rows} == {word_counts.total()}
    assert_same_rows(
        [
            (row.doc_id, row.held_out, row.n_tokens, row.n_known, row.base_score)
            for row in rows
        ],
        [
            (doc_id, doc_id in held_out_ids, *add_one_scores(word_counts, text))
            for doc_id, text in texts.items()
        ],
    )
    assert sum(row.score - row.base_score for row in rows if row.held_out) > 0
