"""Recommend profiles to each poster based on shared tags."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, isnotnull

from postflow.analytics.tags import explode_tags
from postflow.operators.joins import Salting, salted_join
from postflow.operators.ranking import top_k
from postflow.workspace import materialize, materialize_counted

# Smoothing term added to a profile's total tag uses, so a single post's tags are not overweighted.
PRIOR_USES = 25


def recommend_profiles(posts: DataFrame, k: int = 5) -> DataFrame:
    """Return the top ``k`` other profiles for each poster, ranked by their best shared tag.

    A profile's interest in a tag is that tag's share of its tag uses. A pair's score is the maximum
    over shared tags of the product of their interests, divided by the square root of the number of
    profiles using the tag to downweight common tags. ``shared_tag`` holds the top-scoring tag and
    explains the recommendation. Posters with no shared tags get no recommendations.

    The result is exact without a full self-join on tag: for any poster, a profile outside a tag's
    top ``k + 1`` by interest is outranked on that tag by ``k`` other profiles.
    """
    tag_uses = explode_tags(posts.where(isnotnull("poster_name")), "poster_name")
    counts = materialize_counted(
        tag_uses.groupBy("poster_name", "tag").count(), "tag-counts"
    )
    totals = counts.rows.groupBy("poster_name").agg(F.sum("count").alias("total"))
    interest = (col("count") / (col("total") + PRIOR_USES)).alias("interest")
    with_totals = salted_join(
        counts.rows, totals, ["poster_name"], ["tag"], n_facts=counts.count
    )
    interests = materialize(
        with_totals.select("poster_name", "tag", interest), "interests"
    )

    candidates = (
        top_k(interests, ["tag"], [desc("interest"), "poster_name"], k + 1)
        .join(interests.groupBy("tag").count(), "tag")
        .selectExpr(
            "tag",
            "poster_name AS recommended_profile",
            "interest / sqrt(count) AS appeal",
        )
    )
    tag_score = expr("struct(interest * appeal AS score, tag AS shared_tag)")
    tag_salting = Salting(interests, ["tag"], ["poster_name"], counts.count)
    scored = (
        tag_salting.join(tag_salting.partitioned(interests), candidates)
        .where("poster_name != recommended_profile")
        .groupBy("poster_name", "recommended_profile")
        .agg(F.max(tag_score).alias("best"))
    )
    ranked = top_k(
        scored, ["poster_name"], [desc("best.score"), "recommended_profile"], k
    )
    return ranked.select("poster_name", "rank", "recommended_profile", "best.*")
