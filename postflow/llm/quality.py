"""Document quality classifier: a naive Bayes SVM (NB-SVM) on word and word-shape n-grams."""

from collections.abc import Sequence
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase, digits

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, explode, lit, sequence, size, xxhash64

from postflow.llm.arrays import (
    chain,
    lengths_to_offsets,
    run_start_mask,
    mix64,
    sorted_distinct,
)
from postflow.llm.storage import repeatable_sample, store
from postflow.llm.svm import NbSvm, fit_sigmoid, sigmoid
from postflow.llm.tasks import Batches, map_batches, map_texts
from postflow.llm.words import TokenizedTexts, split_words
from postflow.operators.ranking import top_k

# N-grams are hashed to this many bits, which keeps the broadcast model at 8 MB.
FEATURE_BITS = 20
# Each fit runs in a single task, so the sample of labelled documents is capped by both row count
# and total feature count. At the cap, the features use about 130 MB.
MAX_EXAMPLES = 20_000
MAX_INDICATORS = 16_000_000
CALIBRATION_FOLDS = 3

_FIT_SCHEMA = (
    "fold int, margins array<double>, is_good array<boolean>, "
    "ratios array<float>, weights array<float>, intercept double"
)
_BYTE_CLASSES = np.arange(256, dtype=np.uint64)
_BYTE_CLASSES[[*ascii_lowercase.encode(), *range(0x80, 0x100)]] = ord("a")
_BYTE_CLASSES[list(ascii_uppercase.encode())] = ord("A")
_BYTE_CLASSES[list(digits.encode())] = ord("0")


@dataclass(frozen=True)
class QualityModel:
    """An SVM with a linear calibration that maps its margins to log odds."""

    machine: NbSvm
    slope: float
    offset: float

    @classmethod
    def train(
        cls,
        documents: DataFrame,
        labels: DataFrame,
        penalty: float = 1.0,
        max_examples: int = MAX_EXAMPLES,
        max_indicators: int = MAX_INDICATORS,
    ) -> "QualityModel":
        """Train on the full ``text`` of documents whose ``doc_id`` has a ``label`` of 0 or 1.

        Uses a deterministic sample capped by ``max_examples`` and ``max_indicators``. Null ids,
        other label values and ids with conflicting labels are ignored. Documents are deduplicated
        by id, keeping the text that sorts first. With no examples, every score is 0.5. Scores are
        calibrated on out-of-fold margins.
        """

        def fit_fold(batches: Batches) -> Batches:
            if sample := list(batches):
                yield _fit_with_holdout_fold(pa.Table.from_batches(sample), penalty)

        examples = sample_examples(documents, labels, max_examples, max_indicators)
        folds = explode(sequence(lit(0), lit(CALIBRATION_FOLDS)))
        folds_df = examples.withColumn("fold", folds).repartitionById(
            CALIBRATION_FOLDS + 1, "fold"
        )
        fold_results = (
            map_batches(folds_df, fit_fold, _FIT_SCHEMA).toArrow().sort_by("fold")
        )
        if not len(fold_results):
            return cls(
                NbSvm.fit([], np.zeros(0, bool), 1 << FEATURE_BITS, penalty), 1.0, 0.0
            )
        margins, is_positive, ratios, weights = (
            pc.list_flatten(fold_results[name]).to_numpy()
            for name in ("margins", "is_good", "ratios", "weights")
        )
        slope, offset = fit_sigmoid(margins, is_positive)
        if slope <= 0:
            # Too few examples to calibrate; fall back to raw margins, which still rank the texts.
            slope, offset = 1.0, 0.0
        return cls(
            NbSvm(ratios, weights, fold_results["intercept"][-1].as_py()), slope, offset
        )

    def scores(self, texts: Sequence[bytes]) -> np.ndarray:
        """Return the predicted probability of label 1 for each text."""
        return sigmoid(
            self.slope * self.machine.margins(extract_features(texts)) + self.offset
        )

    def score(self, documents: DataFrame, output: str = "score") -> DataFrame:
        """Score each full ``text`` into the ``output`` column, replacing it if it already exists.

        Scores depend only on the text; null, empty and blank texts all get the same score. All
        rows, including duplicates, and all other columns are preserved. Does not shuffle.
        """
        spark = documents.sparkSession
        model_bc = spark.sparkContext.broadcast(self)
        score = map_texts(
            spark, lambda texts: pa.array(model_bc.value.scores(texts)), "double"
        )
        return documents.withColumn(output, score)


def extract_features(texts: Sequence[bytes]) -> list[np.ndarray]:
    """Return each text's distinct hashed unigrams and bigrams of words and word shapes."""
    words = split_words(texts)
    text_indices = np.repeat(
        np.arange(len(texts), dtype=np.uint64), np.diff(words.offsets)
    )
    has_previous = ~run_start_mask(text_indices)
    key_prefixes = text_indices << FEATURE_BITS
    feature_keys = []
    for unigrams in (words.hashes, _word_shapes(words, has_previous)):
        bigrams = chain(np.roll(unigrams, 1), unigrams)
        feature_keys.append(key_prefixes | unigrams >> 64 - FEATURE_BITS)
        feature_keys.append((key_prefixes | bigrams >> 64 - FEATURE_BITS)[has_previous])
    unique_keys = sorted_distinct(np.concatenate(feature_keys))
    ends = unique_keys.searchsorted(
        np.arange(1, len(texts) + 1, dtype=np.uint64) << FEATURE_BITS
    )
    return np.split((unique_keys & (1 << FEATURE_BITS) - 1).astype(np.int32), ends)[:-1]


def _word_shapes(words: TokenizedTexts, has_previous: np.ndarray) -> np.ndarray:
    """Return a hash of each word's shape.

    A shape combines the character classes of the first two and last two bytes with whether the word
    repeats the previous one. This lets the model learn all-caps text, symbols and word repetition
    from few examples, in any language.
    """
    first, last = words.starts, words.ends - 1
    is_repeat = has_previous & ~run_start_mask(words.hashes)
    shapes = is_repeat.astype(np.uint64) + (
        is_repeat & np.roll(is_repeat, 1) & np.roll(is_repeat, 2)
    )
    for position in (
        first,
        np.minimum(first + 1, last),
        np.maximum(last - 1, first),
        last,
    ):
        shapes = shapes << 8 | _BYTE_CLASSES[words.data[position]]
    return mix64(shapes)


def sample_examples(
    documents: DataFrame, labels: DataFrame, max_examples: int, max_indicators: int
) -> DataFrame:
    """Return a training sample with ``features``, ``is_good`` and the sort key ``draw``.

    Only the sampled texts are shuffled.
    """
    valid_labels = (
        labels.where(col("label").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.min("label").alias("label"), F.max("label").alias("greatest"))
        .where("label = greatest")
        .join(documents.select("doc_id").distinct(), "doc_id", "left_semi")
    )
    stored_labels = store(
        valid_labels.select("doc_id", (col("label") == 1).alias("is_good")), "labels"
    )
    sampled_labels = repeatable_sample(
        stored_labels.rows, "doc_id", stored_labels.count, max_examples
    )

    def featurize(texts: list[bytes]) -> pa.Array:
        return pa.array(extract_features(texts), pa.list_(pa.int32()))

    features = map_texts(documents.sparkSession, featurize, "array<int>").alias(
        "features"
    )
    texts_df = documents.select("doc_id", "text").join(
        broadcast(sampled_labels), "doc_id"
    )
    examples = top_k(texts_df, ["doc_id"], ["text"], 1).select(
        xxhash64("doc_id", lit("order")).alias("draw"), "is_good", features
    )
    sample = store(examples.withColumn("size", size("features")), "examples").rows

    sizes = sample.select("draw", "size").toArrow().sort_by("draw")
    n_within_limit = np.count_nonzero(
        lengths_to_offsets(sizes["size"].to_numpy())[1:] <= max_indicators
    )
    if n_within_limit < len(sizes):
        sample = sample.where(col("draw") < sizes["draw"][n_within_limit].as_py())
    return sample.drop("size")


def _fit_with_holdout_fold(sample: pa.Table, penalty: float) -> pa.RecordBatch:
    """Fit a model with one fold held out and return that fold's margins.

    The last fold is empty, so its fit uses every example and returns the final model parameters.
    """
    fold = sample["fold"][0].as_py()
    order = np.argsort(sample["draw"].to_numpy())
    # Converting chunk by chunk keeps the feature lists as zero-copy views of the sample.
    examples = np.concatenate(
        [chunk.to_numpy(False) for chunk in sample["features"].chunks]
    )[order]
    is_positive = sample["is_good"].to_numpy()[order]
    is_held_out = (
        np.argsort(np.argsort(is_positive, kind="stable")) % CALIBRATION_FOLDS == fold
    )
    model = NbSvm.fit(
        examples[~is_held_out], is_positive[~is_held_out], 1 << FEATURE_BITS, penalty
    )
    param_slice = slice(None if fold == CALIBRATION_FOLDS else 0)
    return pa.record_batch(
        {
            "fold": np.int32([fold]),
            "margins": [model.margins(examples[is_held_out])],
            "is_good": [is_positive[is_held_out]],
            "ratios": [model.ratios[param_slice]],
            "weights": [model.weights[param_slice]],
            "intercept": [model.intercept],
        }
    )
