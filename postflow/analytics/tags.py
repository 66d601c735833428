"""Tag reports: usage, trends, co-occurrence, communities and profile similarity."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    col,
    count,
    count_distinct,
    desc,
    explode,
    explode_outer,
    isnotnull,
    lag,
    when,
)

from postflow.functions.fields import tags
from postflow.functions.periods import period_start
from postflow.operators.cooccurrence import find_frequent_pairs, compute_pair_lifts
from postflow.operators.graphs import detect_communities
from postflow.operators.ranking import top_k
from postflow.operators.similarity import similar_sets
from postflow.workspace import materialize


def explode_tags(posts: DataFrame, *columns: str) -> DataFrame:
    """Explode tags into one row per post and ``tag``, keeping the given columns."""
    return posts.select(*columns, explode(tags("tag_list")).alias("tag"))


def top_tags(posts: DataFrame, k: int = 10) -> DataFrame:
    """Return the top ``k`` tags by post count in each category, with distinct profile counts."""
    counts = (
        explode_tags(posts.where(isnotnull("category")), "category", "poster_name")
        .groupBy("category", "tag")
        .agg(
            count("*").alias("n_posts"),
            count_distinct("poster_name").alias("n_profiles"),
        )
    )
    ranked = top_k(counts, ["category"], [desc("n_posts"), "tag"], k)
    return ranked.select("category", "rank", "tag", "n_posts", "n_profiles")


def trending(posts: DataFrame, k: int = 10) -> DataFrame:
    """Return the top ``k`` tags by month-over-month post gain for each month after the first."""
    month = col("month_start")
    post_tags = posts.select(
        period_start("ingested_at", "month").alias("month_start"),
        explode_outer(tags("tag_list")).alias("tag"),
    )
    # Count untagged posts under a null tag, because they can also determine the first month.
    monthly_counts = post_tags.groupBy(month, "tag").agg(count("*").alias("n_posts"))
    counts = materialize(monthly_counts, "tag-months")
    tag_window = Window.partitionBy("tag").orderBy(month)
    is_consecutive = lag(month).over(tag_window) == add_months(month, -1)
    trending_tags = (
        counts.where(isnotnull("tag"))
        .withColumn(
            "n_previous",
            when(is_consecutive, lag("n_posts").over(tag_window)).otherwise(0),
        )
        .withColumn("gain", col("n_posts") - col("n_previous"))
        .where((col("gain") > 0) & (month > counts.select(F.min(month)).scalar()))
    )
    ranked = top_k(trending_tags, ["month_start"], [desc("gain"), "tag"], k)
    return ranked.select(month, "rank", "tag", "n_posts", "n_previous", "gain")


def pair_affinity(posts: DataFrame, min_posts: int = 5) -> DataFrame:
    """Compute lift for tag pairs that co-occur in at least ``min_posts`` posts."""
    return compute_pair_lifts(_tag_sets(posts), min_posts).withColumnsRenamed(
        {"a": "tag_a", "b": "tag_b"}
    )


def communities(posts: DataFrame, min_posts: int = 3) -> DataFrame:
    """Detect communities in the graph of tags that co-occur in at least ``min_posts`` posts."""
    edges = find_frequent_pairs(_tag_sets(posts), min_posts).selectExpr(
        "a", "b", "n_both AS weight"
    )
    return detect_communities(edges).selectExpr(
        "node AS tag", "strength AS link_weight", "community", "size AS community_size"
    )


def similar_profiles(
    posts: DataFrame, threshold: float = 0.5, min_tags: int = 5
) -> DataFrame:
    """Find profile pairs whose tag sets have a Jaccard similarity of at least ``threshold``."""
    profile_tags = explode_tags(
        posts.where(isnotnull("poster_name")), "poster_name"
    ).toDF("owner", "item")
    pairs = similar_sets(profile_tags, threshold, min_tags)
    return pairs.withColumnsRenamed({"a": "poster_a", "b": "poster_b"})


def _tag_sets(posts: DataFrame) -> DataFrame:
    return posts.select(tags("tag_list").alias("items"))
