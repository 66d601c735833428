"""Settings for stateful streaming queries. A query retains the settings of its first run."""

from pyspark.sql import SparkSession

from postflow.session import (
    runs_on_one_machine,
    get_shuffle_partitions,
    get_unset_defaults,
)

SMALL_STATE_PARTITIONS = 4

_SHUFFLE_PARTITIONS_SETTING = "spark.sql.shuffle.partitions"
_CHANGELOG_SETTING = (
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled"
)
_ROCKSDB_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    # Each store would preallocate 4 MB, and a finished run's stores stay open during the next run.
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}


def get_small_state_settings(spark: SparkSession) -> dict[str, str]:
    """Return settings for state with one row per hour or day.

    The partition count is capped because every partition writes files in every batch.
    """
    return {
        _SHUFFLE_PARTITIONS_SETTING: str(
            min(get_shuffle_partitions(spark), SMALL_STATE_PARTITIONS)
        )
    }


def get_large_state_settings(
    spark: SparkSession, short_runs: bool = False
) -> dict[str, str]:
    """Return settings for state that grows with traffic, using RocksDB to keep it off-heap.

    Each batch writes a changelog, and snapshots are taken in the background. Short runs end before
    a snapshot is taken, so each would replay the changelogs of earlier runs, including rows evicted
    long ago. With ``short_runs``, each batch writes a snapshot instead.
    """
    settings = get_unset_defaults(
        spark,
        _ROCKSDB_SETTINGS | {_CHANGELOG_SETTING: "false" if short_runs else "true"},
    )
    if runs_on_one_machine(spark):
        cores = spark.sparkContext.defaultParallelism
        settings[_SHUFFLE_PARTITIONS_SETTING] = str(
            min(get_shuffle_partitions(spark), cores)
        )
    return settings
