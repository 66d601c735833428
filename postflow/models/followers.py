"""Estimate follower counts from post content, for posts with missing user information."""

from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    greatest,
    isnotnull,
    length,
    lit,
    log10,
)

from postflow.models.features import (
    TOKENS_COL,
    UNBOUNDED_MAX_ITER,
    size_bucket_token,
    tag_tokens,
    build_token_hasher,
    value_tokens,
)
from postflow.workspace import cached

N_FEATURES = 1 << 16


def log_followers() -> Column:
    """Return ``log10(follower_count + 1)``."""
    return log10(col("follower_count").cast("double") + 1)


def with_description_length(events: DataFrame) -> DataFrame:
    """Replace ``description`` with ``description_length``; the estimator only needs the length."""
    return events.withColumn("description_length", length("description")).drop(
        "description"
    )


@dataclass(frozen=True)
class FollowerEstimator:
    """Ridge regression of :func:`log_followers` on a post's tags and metadata.

    Profiles with many followers use more tags, longer descriptions and more video, and each profile
    tends to reuse its own tags. Word features from the title and description reduced accuracy.

    Input posts must be preprocessed with :func:`with_description_length`.
    """

    model: PipelineModel

    @classmethod
    def train(
        cls, posts: DataFrame, prior_posts: float = 5.0, tolerance: float = 1e-6
    ) -> "FollowerEstimator | None":
        """Train on the posts that have a follower count, or return None if there are none.

        ``prior_posts`` sets the regularization: the weight of a token seen in that many posts is
        shrunk by about half. Training stops when the loss changes by less than ``tolerance``.
        """
        hasher = build_token_hasher(N_FEATURES)
        labeled = hasher.transform(
            _with_tokens(posts.where(isnotnull("follower_count")))
        )
        with cached(
            labeled.select("features", log_followers().alias("label"))
        ) as examples:
            n_examples = examples.count()
            if not n_examples:
                return None
            ridge = LinearRegression(
                regParam=prior_posts / n_examples,
                standardization=False,
                maxIter=UNBOUNDED_MAX_ITER,
                tol=tolerance,
                solver="l-bfgs",
            )
            return cls(PipelineModel([hasher, ridge.fit(examples)]))

    def predict(self, posts: DataFrame) -> DataFrame:
        """Add ``predicted_log_followers``, clipping negative predictions to zero."""
        estimate = greatest("prediction", lit(0.0)).alias("predicted_log_followers")
        return self.model.transform(_with_tokens(posts)).select(
            *posts.columns, estimate
        )


def _with_tokens(posts: DataFrame) -> DataFrame:
    sizes = {"tags": F.size(TOKENS_COL), "description": col("description_length")}
    size_tokens = array(
        *(size_bucket_token(name, size) for name, size in sizes.items())
    )
    tokens = concat(
        TOKENS_COL, size_tokens, value_tokens("category", "is_image_or_video")
    )
    return posts.withColumn(TOKENS_COL, tag_tokens()).withColumn(TOKENS_COL, tokens)
