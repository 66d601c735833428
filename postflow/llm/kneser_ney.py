"""An interpolated modified Kneser-Ney language model for scoring document perplexity.

The estimator follows Chen and Goodman, "An Empirical Study of Smoothing Techniques for Language
Modeling" (1998). The lowest order is interpolated with a uniform distribution over the vocabulary
plus one unknown token. Texts are tokenized into ASCII-lowercased words and an end-of-text token.
"""

import uuid
from collections.abc import Iterator, Sequence
from dataclasses import asdict, dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from postflow import filesystem
from postflow.llm.arrays import chain, hash_columns, segment_sums
from postflow.llm.hash_arrays import HashArrays, MappedFolder, share_with_workers
from postflow.llm.ngram_counts import (
    SLICE_BYTES,
    START_ID,
    CountTable,
    count_ngrams,
    count_words,
    hash_tokens,
)
from postflow.llm.tasks import (
    make_arrow_udf,
    text_bytes,
    text_slices,
    with_struct_fields,
)

# Used when an order has too few n-grams to estimate its discounts.
FALLBACK_DISCOUNTS = (0.5, 1.0, 1.5)

_SCORE_TYPE = "n_tokens bigint, n_known bigint, base_score double, score double, perplexity double"


@dataclass(frozen=True)
class LanguageModel:
    """Metadata for a stored model. The counts stay in files that the workers memory-map."""

    words_folder: str
    ngrams_folder: str
    words: CountTable
    orders: tuple[CountTable, ...]

    @classmethod
    def train(
        cls, documents: DataFrame, folder: str, order: int = 3
    ) -> "LanguageModel":
        """Count all n-grams in ``text`` and save the model to a new ``folder``.

        The folder must be accessible to the executors. A null text is treated as empty and yields
        one token. Duplicate rows are counted each time, and other columns are ignored. A model
        trained on no documents has an empty vocabulary and gives every token probability 1.
        """
        if order < 1:
            raise ValueError("order must be positive")
        spark = documents.sparkSession
        folder = filesystem.qualify_path(spark, folder)
        if filesystem.exists(spark, f"{folder}/model.json"):
            raise FileExistsError(f"{folder} already holds a model")
        # Spark identifies folders copied to executors by base name, so the names must be unique.
        words_folder, ngrams_folder = (
            f"{folder}/{name}-{uuid.uuid4().hex[:16]}" for name in ("words", "n-grams")
        )
        words = count_words(documents, words_folder)
        orders = count_ngrams(documents, words, words_folder, order, ngrams_folder)
        model = cls(words_folder, ngrams_folder, words, tuple(orders))
        filesystem.write_json(spark, f"{folder}/model.json", asdict(model))
        return model

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "LanguageModel":
        """Load the model that :meth:`train` saved to ``folder``."""

        def parse_counts(
            table: dict, distinct: int, total: int, counts_of_counts: list
        ) -> CountTable:
            return CountTable(
                HashArrays(**table), distinct, total, tuple(counts_of_counts)
            )

        metadata = filesystem.read_json(spark, f"{folder}/model.json")
        orders = tuple(parse_counts(**order) for order in metadata["orders"])
        return cls(
            metadata["words_folder"],
            metadata["ngrams_folder"],
            parse_counts(**metadata["words"]),
            orders,
        )

    def score(self, documents: DataFrame, copy_model: bool = False) -> DataFrame:
        """Add score columns for each full ``text``, replacing columns with the same names.

        Adds ``n_tokens``, ``n_known`` (tokens seen in training), ``score`` (the log10 probability
        of the text), per-token ``perplexity``, and ``base_score`` (the log10 probability under an
        add-one unigram baseline). A null text is treated as empty. All rows, including duplicates,
        and all other columns are preserved, and no shuffle is needed. ``copy_model`` copies the
        model files to the executors' disks even if they could be memory-mapped in place.
        """
        spark = documents.sparkSession
        words_path = share_with_workers(spark, self.words_folder, copy_model)
        ngrams_path = share_with_workers(spark, self.ngrams_folder, copy_model)

        def score_texts(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
            word_files = MappedFolder(words_path())
            ngram_files = MappedFolder(ngrams_path())
            for column in columns:
                for _, texts in text_slices(column, SLICE_BYTES):
                    yield self._scores(texts, word_files, ngram_files)

        return with_struct_fields(
            documents, make_arrow_udf(spark, score_texts, _SCORE_TYPE)(text_bytes())
        )

    def _scores(
        self,
        texts: Sequence[bytes],
        word_files: MappedFolder,
        ngram_files: MappedFolder,
    ) -> pa.StructArray:
        hashes, offsets = hash_tokens(texts)
        counts, ids = self.words.table.find(word_files, hashes)
        add_one_probs = (counts + 1) / (self.words.total + self.words.distinct + 1)
        padded_ids = np.insert(ids, offsets[:-1], START_ID)
        probs = self._probabilities(padded_ids, ngram_files)[padded_ids != START_ID]
        n_tokens = np.diff(offsets)
        score = segment_sums(np.log10(probs), offsets)
        columns = {
            "n_tokens": n_tokens,
            "n_known": segment_sums((counts > 0).astype(np.int64), offsets),
            "base_score": segment_sums(np.log10(add_one_probs), offsets),
            "score": score,
            "perplexity": 10 ** (-score / n_tokens),
        }
        return pa.record_batch(columns).to_struct_array()

    def _probabilities(self, ids: np.ndarray, files: MappedFolder) -> np.ndarray:
        """Compute each token's probability given its context, interpolating one order at a time.

        ``positions`` indexes the tokens whose context of the current length was seen in training.
        No n-gram extends past an end-of-text token, so contexts never cross text boundaries.
        """
        unigrams = self.orders[0]
        probs = np.full(len(ids), 1 / (self.words.distinct + 1))
        if not unigrams.total:
            return probs
        n1, n2, *_ = unigrams.counts_of_counts
        totals = unigrams.total
        counts_of_counts = np.array([n1, n2, unigrams.distinct - n1 - n2])
        positions = np.arange(len(ids))
        hashes = hash_columns(ids[None])
        for order in self.orders:
            discounts = np.array([0, *estimate_discounts(order.counts_of_counts)])
            counts, *context_stats = order.table.find(files, hashes).view(np.int64)
            discounted = counts - discounts[np.minimum(counts, 3)]
            probs[positions] = (
                discounted + discounts[1:] @ counts_of_counts * probs[positions]
            ) / totals
            if context_stats:
                context_indices = np.flatnonzero(
                    context_stats[0][: np.searchsorted(positions, len(ids) - 1)]
                )
                totals, *counts_of_counts = (
                    column[context_indices] for column in context_stats
                )
                positions = positions[context_indices] + 1
                hashes = chain(hashes[context_indices], ids[positions])
        return probs


def estimate_discounts(counts_of_counts: Sequence[int]) -> tuple[float, ...]:
    """Estimate the discounts for counts of 1, 2 and 3+ from the frequencies of counts 1 to 4."""
    if not all(counts_of_counts):
        return FALLBACK_DISCOUNTS
    n = (0, *counts_of_counts)
    base = n[1] / (n[1] + 2 * n[2])
    discounts = tuple(
        count - (count + 1) * base * n[count + 1] / n[count] for count in (1, 2, 3)
    )
    return discounts if min(discounts) > 0 else FALLBACK_DISCOUNTS
