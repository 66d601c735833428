"""Find item pairs that frequently co-occur in the same basket.

A basket is a row with an array of distinct ``items``. Pairs are generated per row and partially
aggregated in the same task, so popular items and pairs do not cause skew.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count,
    explode,
    expr,
    lit,
    posexplode,
    sha2,
    size,
    sort_array,
    to_json,
    unhex,
    zeroifnull,
)

from postflow.operators.joins import Salting, salted_join
from postflow.session import get_shuffle_partitions
from postflow.workspace import MaterializedFrame, materialize, materialize_counted

# Up to this basket size, generating all pairs is cheaper than the shuffles needed for pruning.
SHORT_BASKET_THRESHOLD = 24


def find_frequent_pairs(baskets: DataFrame, min_count: int) -> DataFrame:
    """Return pairs ``a < b`` found in at least ``min_count`` baskets, with the count ``n_both``."""
    materialized = _materialize_baskets(baskets).rows
    return _count_pairs(
        materialized, _find_frequent_items(materialized, min_count), min_count
    )


def compute_pair_lifts(baskets: DataFrame, min_count: int) -> DataFrame:
    """Return the frequent pairs with their item counts (``n_a``, ``n_b``) and ``lift``."""
    materialized = _materialize_baskets(baskets)
    frequent = materialize(
        _find_frequent_items(materialized.rows, min_count), "frequent-items"
    )
    pairs = materialize_counted(
        _count_pairs(materialized.rows, frequent, min_count), "frequent-pairs"
    )
    with_counts = pairs.rows
    for item_col, other_col in (("a", "b"), ("b", "a")):
        item_salting = Salting(pairs.rows, [item_col], [other_col], pairs.count)
        with_counts = item_salting.join(
            with_counts, frequent.toDF(item_col, f"n_{item_col}")
        )
    lift = expr(f"double(n_both) * {materialized.count} / (double(n_a) * n_b)")
    return with_counts.select("a", "b", "n_both", "n_a", "n_b", lift.alias("lift"))


def _materialize_baskets(baskets: DataFrame) -> MaterializedFrame:
    """Materialize the non-empty baskets with their items sorted."""
    # The generator stops the optimizer from re-evaluating the items expression in the filter.
    sorted_baskets = baskets.select(explode(array(sort_array("items"))).alias("items"))
    return materialize_counted(sorted_baskets.where(size("items") > 0), "baskets")


def _find_frequent_items(baskets: DataFrame, min_count: int) -> DataFrame:
    counts = baskets.select(explode("items").alias("item")).groupBy("item").count()
    return counts.where(col("count") >= min_count)


def _count_pairs(baskets: DataFrame, frequent: DataFrame, min_count: int) -> DataFrame:
    """Count frequent pairs. Long baskets are pruned, then split across tasks, never truncated."""
    is_short = size("items") <= SHORT_BASKET_THRESHOLD
    short_basket_items = _with_later_items(
        baskets.where(is_short).withColumn("copies", lit(1))
    )
    long_basket_items = _with_later_items(
        _prune_baskets(baskets.where(~is_short), frequent)
    )
    return (
        long_basket_items.repartition(
            get_shuffle_partitions(baskets.sparkSession), "a", "later"
        )
        .unionByName(short_basket_items)
        .select("a", explode("later").alias("b"), "copies")
        .groupBy("a", "b")
        .agg(F.sum("copies").alias("n_both"))
        .where(col("n_both") >= min_count)
    )


def _prune_baskets(baskets: DataFrame, frequent: DataFrame) -> DataFrame:
    """Deduplicate baskets, counting ``copies``, and drop items too rare for any frequent pair."""
    distinct = materialize_counted(
        baskets.groupBy("items").agg(count("*").alias("copies")),
        "long-baskets",
        n_uses=zeroifnull(F.sum(size("items"))),
    )
    with_ids = distinct.rows.withColumn("basket", unhex(sha2(to_json("items"), 256)))
    items = with_ids.select("basket", "copies", explode("items").alias("item"))
    return (
        salted_join(
            items,
            frequent,
            ["item"],
            ["basket"],
            "left_semi",
            distinct.measures["n_uses"],
        )
        .groupBy("basket", "copies")
        .agg(sort_array(collect_list("item")).alias("items"))
    )


def _with_later_items(baskets: DataFrame) -> DataFrame:
    """Explode to one row per item (``a``), with the items after it in its basket (``later``)."""
    exploded = baskets.select("copies", "items", posexplode("items").alias("at", "a"))
    return exploded.selectExpr(
        "copies", "a", "slice(items, at + 2, size(items)) AS later"
    )
