"""Image reports: download retries, reposts and the repost graph between profiles."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    every,
    isnotnull,
    min_by,
    struct,
    when,
)

from postflow.operators.graphs import connected_components, page_rank
from postflow.operators.joins import Salting
from postflow.schema import ENVELOPE_COLUMNS


def download_retries(posts: DataFrame) -> DataFrame:
    """Return one row per image URL that has a failed download and no successful one in any post."""
    is_pending = col("downloaded") == 0
    earliest = F.min(
        when(is_pending, struct(*ENVELOPE_COLUMNS, "unique_id", "save_location"))
    )
    return (
        posts.where(_has_image() & col("downloaded").isin(0, 1))
        .groupBy("image_src")
        .agg(
            every(is_pending).alias("missing"),
            count("*").alias("n_waiting"),
            earliest.alias("first"),
        )
        .where("missing")
        .select(
            "image_src",
            "n_waiting",
            "first.unique_id",
            "first.save_location",
            col("first.ingested_at").alias("waiting_since"),
        )
    )


def reposts(events: DataFrame) -> DataFrame:
    """Find images used in two or more posts, with their original poster and usage counts."""
    image_events = events.where(_has_image())
    usage_counts = image_events.groupBy("image_src").agg(
        count_distinct("unique_id").alias("n_posts"),
        count_distinct("poster_name").alias("n_profiles"),
        count_distinct("category").alias("n_categories"),
    )
    # Aggregate separately: min over a struct would force a sort aggregate for the distinct counts.
    first_last_seen = image_events.groupBy("image_src").agg(
        F.min(struct(*ENVELOPE_COLUMNS, "unique_id", "poster_name")).alias("first"),
        F.max("ingested_at").alias("last_seen"),
    )
    return (
        usage_counts.where(col("n_posts") >= 2)
        .join(first_last_seen, "image_src")
        .select(
            *usage_counts.columns,
            col("first.unique_id").alias("first_unique_id"),
            col("first.poster_name").alias("first_poster"),
            col("first.ingested_at").alias("first_seen"),
            "last_seen",
        )
    )


def repost_links(events: DataFrame) -> DataFrame:
    """Build edges from each reposter (``source``) to the image's original poster (``target``).

    An image with n posters yields n - 1 edges, which give the same connectivity as all pairs.
    """
    image_events = events.where(_has_image() & isnotnull("poster_name"))
    original_posters = (
        image_events.groupBy("image_src")
        .agg(
            min_by("poster_name", struct(*ENVELOPE_COLUMNS)).alias("target"),
            (F.min("poster_name") != F.max("poster_name")).alias("shared"),
        )
        .where("shared")
    )
    posters = image_events.select(
        "image_src", col("poster_name").alias("source")
    ).distinct()
    edges = Salting(image_events, ["image_src"], spread_by=["source"]).join(
        posters, original_posters
    )
    return edges.where("source != target").select("source", "target").distinct()


def profile_pagerank(
    events: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute each profile's PageRank in the repost graph and its number of reposters."""
    ranks = page_rank(_profiles(events), repost_links(events), iterations, damping)
    return ranks.toDF("poster_name", "score", "n_reposters")


def repost_components(events: DataFrame) -> DataFrame:
    """Find the repost graph's connected components, each labelled by its smallest profile name."""
    components = connected_components(_profiles(events), repost_links(events))
    return components.toDF("poster_name", "network", "network_size")


def _has_image() -> Column:
    return col("image_src") != ""


def _profiles(events: DataFrame) -> DataFrame:
    return events.select(col("poster_name").alias("node")).dropna().distinct()
