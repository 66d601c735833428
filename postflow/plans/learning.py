"""Machine learning plans that train on the archive and predict on held-out posts or weeks."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, lit

from postflow.functions.periods import utc_midnight
from postflow.models.classifier import CategoryClassifier
from postflow.models.followers import (
    FollowerEstimator,
    log_followers,
    with_description_length,
)
from postflow.models.forecast import forecast_volume
from postflow.models.recommendations import recommend_profiles
from postflow.models.segments import segment_profiles
from postflow.operators.ranking import latest_per_key
from postflow.plans.inputs import InputTables
from postflow.workspace import materialize, new_work_path

TRAINING_END = date(2024, 10, 1)


def category_classifier(
    spark: SparkSession,
    data_dir: str,
    training_end: date = TRAINING_END,
    model_path: str | None = None,
) -> DataFrame:
    """Train and save a category classifier on posts before the cutoff, then score later posts.

    The model is saved to ``model_path``, which must not exist yet and defaults to a work directory.
    """
    columns = (
        "unique_id",
        "category",
        "title",
        "description",
        "tag_list",
        "ingested_at",
    )
    posts = materialize(InputTables(spark, data_dir).posts().select(*columns), "posts")
    is_train = col("ingested_at") < utc_midnight(training_end)
    classifier = CategoryClassifier.train(posts.where(is_train))
    if classifier:
        classifier.save(model_path or new_work_path(spark, "category-model"))
        scored = classifier.predict(posts.where(~is_train))
    else:
        scored = posts.where(~is_train).withColumn(
            "predicted_category", lit(None).cast("string")
        )
    return scored.select("unique_id", "category", "predicted_category")


def follower_count_estimate(
    spark: SparkSession, data_dir: str, training_end: date = TRAINING_END
) -> DataFrame:
    """Train on posts before the cutoff and predict follower counts for later or unlabeled posts.

    Counts are reported as ``log10(1 + count)``. The actual value is included alongside the
    prediction when available.
    """
    feature_columns = (
        "category",
        "description_length",
        "tag_list",
        "is_image_or_video",
    )
    columns = ("unique_id", *feature_columns, "follower_count", "ingested_at")
    events = with_description_length(InputTables(spark, data_dir).events())
    posts = materialize(latest_per_key(events, ["unique_id"]).select(*columns), "posts")
    is_train = (col("ingested_at") < utc_midnight(training_end)) & isnotnull(
        "follower_count"
    )
    estimator = FollowerEstimator.train(posts.where(is_train))
    if estimator:
        scored = estimator.predict(posts.where(~is_train))
    else:
        null_prediction = lit(None).cast("double")
        scored = posts.where(~is_train).withColumn(
            "predicted_log_followers", null_prediction
        )
    actual = log_followers().alias("log_followers")
    return scored.select("unique_id", actual, "predicted_log_followers")


def profile_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster profiles into eight segments by the category distribution of their posts.

    Only profiles with at least three posts are included. Recommendations can then draw from each
    segment; a small ``squared_distance`` indicates a profile close to the centroid.
    """
    return segment_profiles(InputTables(spark, data_dir).posts())


def category_volume_forecast(
    spark: SparkSession, data_dir: str, origin: date = date(2024, 11, 25)
) -> DataFrame:
    """Forecast weekly event counts per category for four weeks, alongside the actual counts.

    The forecast horizon starts at ``origin``, and only earlier events are used for training.
    """
    return forecast_volume(InputTables(spark, data_dir).events(), origin)


def personal_profile_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend five profiles with a shared interest to each poster, along with the matching tag.

    Tags that are rare across profiles but frequent for both score highest, which keeps the
    recommendations personalized and avoids popularity bias.
    """
    return recommend_profiles(InputTables(spark, data_dir).posts())
