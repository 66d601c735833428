"""Materialization, join and sampling helpers for the corpus operators."""

import math
from collections.abc import Sequence
from contextlib import AbstractContextManager

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import bit_or, broadcast, col, expr, lit, pmod, xxhash64

from postflow.operators.graphs import compute_component_stars, linked_components
from postflow.operators.joins import salted_join
from postflow.session import (
    HOT_KEY_SETTING,
    hot_key_rows,
    get_shuffle_partitions,
    temporary_settings,
)
from postflow.workspace import MaterializedFrame, materialize_counted

_SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}
# A key with fewer rows than this is not worth salting.
_SMALL_ROW_COUNT = 100
# Tens of megabytes when broadcast, and selective for up to about 50 million keys.
_BITMAP_WORDS = 1 << 20


def eager_shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Return a context in which Spark deletes a write's shuffle files as soon as it succeeds.

    Shuffle files can be as large as the corpus, and otherwise remain until garbage collection.
    """
    return temporary_settings(spark, _SHUFFLE_CLEANUP_SETTINGS)


def store(rows: DataFrame, label: str, **metrics: Column) -> MaterializedFrame:
    """Materialize ``rows`` in the shared folder, count them, and clean up their shuffle files."""
    with eager_shuffle_cleanup(rows.sparkSession):
        return materialize_counted(rows, label, **metrics)


def collect_metrics(rows: DataFrame, **metrics: Column) -> dict:
    """Like :func:`store`, but keep only the metrics, for tasks that write their own files."""
    observation = Observation()
    metric_cols = [aggregate.alias(name) for name, aggregate in metrics.items()]
    with eager_shuffle_cleanup(rows.sparkSession):
        rows.observe(observation, *metric_cols).write.format("noop").mode(
            "append"
        ).save()
    return observation.get


def spread_join(
    fact_df: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    salt_cols: Sequence[str],
    n_fact_rows: int,
    how: str = "inner",
) -> DataFrame:
    """Join with salting for every key that exceeds one partition's share of ``n_fact_rows``."""
    with _scoped_hot_key_threshold(fact_df.sparkSession, n_fact_rows):
        return salted_join(fact_df, lookup_df, on, salt_cols, how, n_fact_rows)


def bloom_semi_join(rows: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Return the rows whose ``key`` is in ``keys_df``, dropping most others before the shuffle.

    The keys are hashed into a fixed-size Bloom filter, which is broadcast. If the filter
    saturates, more rows are shuffled, but the result is the same.
    """
    word_index = pmod(xxhash64(key), lit(_BITMAP_WORDS))
    bit_mask = expr(f"shiftleft(1L, hash({key}))")
    bitmap_df = keys_df.groupBy(word_index.alias("_word")).agg(
        bit_or(bit_mask).alias("_bits")
    )
    is_set = (word_index == col("_word")) & (bit_mask.bitwiseAND(col("_bits")) != 0)
    return rows.join(broadcast(bitmap_df), is_set, "left_semi").join(
        keys_df, key, "left_semi"
    )


def find_components(edges: MaterializedFrame) -> DataFrame:
    """Return each non-isolated ``node``, its connected ``component`` and the component ``size``."""
    with _scoped_hot_key_threshold(edges.rows.sparkSession, edges.count):
        return linked_components(edges.rows)


def find_min_reachable(edges: MaterializedFrame) -> DataFrame:
    """Return each ``node`` that can reach a smaller node, with the smallest as ``lesser``."""
    with _scoped_hot_key_threshold(edges.rows.sparkSession, edges.count):
        return compute_component_stars(edges.rows).rows


def repeatable_sample(
    rows: DataFrame, key: str, n_rows: int, sample_size: int
) -> DataFrame:
    """Return up to ``sample_size`` of the ``n_rows`` rows, chosen and ordered by a hash of ``key``.

    Rows are filtered before the limit, since each task would otherwise send ``sample_size`` rows.
    """
    key_hash = xxhash64(key, lit("sample"))
    modulus = max(1, math.floor(n_rows / (1.5 * sample_size)))
    return (
        rows.where(pmod(key_hash, lit(modulus)) == 0)
        .orderBy(key_hash)
        .limit(sample_size)
    )


def _scoped_hot_key_threshold(
    spark: SparkSession, n_rows: int
) -> AbstractContextManager[None]:
    rows_per_partition = max(n_rows // get_shuffle_partitions(spark), _SMALL_ROW_COUNT)
    return temporary_settings(
        spark, {HOT_KEY_SETTING: str(min(rows_per_partition, hot_key_rows(spark)))}
    )
