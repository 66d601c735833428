"""Predict a post's category from its text and tags, to impute missing ones and flag wrong ones."""

from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import IndexToString
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_position, col, concat, isnotnull

from postflow.functions.literals import typed_literal
from postflow.models.features import (
    TOKENS_COL,
    get_top_categories,
    tag_tokens,
    build_token_hasher,
    word_tokens,
)

N_FEATURES = 1 << 16
# The model is broadcast and has one weight per category and feature. This limit equals 256 MB.
MAX_WEIGHTS = 1 << 25

PREDICTION_COL = "predicted_category"


@dataclass(frozen=True)
class CategoryClassifier:
    """A complement naive Bayes classifier, which handles class imbalance well.

    Training is a single integer aggregation, so it is deterministic; scoring needs no shuffle.
    """

    model: PipelineModel

    @classmethod
    def train(
        cls,
        posts: DataFrame,
        n_features: int = N_FEATURES,
        max_weights: int = MAX_WEIGHTS,
    ) -> "CategoryClassifier | None":
        """Train on the posts that have a category, or return None if there are none.

        Tokens are hashed into ``n_features`` features. Raises ``ValueError`` if the model would
        need more than ``max_weights`` weights.
        """
        max_categories = max_weights // n_features
        categories = get_top_categories(posts, max_categories + 1)
        if not categories:
            return None
        if len(categories) > max_categories:
            raise ValueError(
                f"the posts have over {max_categories} categories; "
                "lower n_features, or raise max_weights and the memory"
            )
        label = (
            array_position(typed_literal(categories, "array<string>"), col("category"))
            - 1
        )
        training_df = _with_tokens(posts.where(isnotnull("category"))).withColumn(
            "label", label
        )
        hasher = build_token_hasher(n_features)
        naive_bayes = NaiveBayes(
            modelType="complement", probabilityCol="", rawPredictionCol=""
        )
        label_decoder = IndexToString(
            inputCol="prediction", outputCol=PREDICTION_COL, labels=categories
        )
        return cls(
            PipelineModel(
                [hasher, naive_bayes.fit(hasher.transform(training_df)), label_decoder]
            )
        )

    @classmethod
    def load(cls, path: str) -> "CategoryClassifier":
        """Load a saved classifier from ``path``."""
        return cls(PipelineModel.load(path))

    def save(self, path: str) -> None:
        """Save the classifier to a path that does not exist yet."""
        self.model.save(path)

    def predict(self, posts: DataFrame) -> DataFrame:
        """Add ``predicted_category``, which depends on title, description and tag_list only."""
        return self.model.transform(_with_tokens(posts)).select(
            *posts.columns, PREDICTION_COL
        )


def _with_tokens(posts: DataFrame) -> DataFrame:
    return posts.withColumn(TOKENS_COL, concat(word_tokens(), tag_tokens()))
