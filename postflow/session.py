"""SparkSession creation and configuration helpers, with defaults tuned for the jobs."""

import threading
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

HOT_KEY_SETTING = "spark.postflow.hotKeyRows"

# These settings affect only performance and timestamp display, not results.
DEFAULT_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Spark's default, INT96, has no min/max statistics, so timestamp filters cannot skip files.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
}

_settings_lock = threading.RLock()


def build_session(
    app_name: str = "postflow",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a session. Cluster configuration and ``settings`` override the defaults."""
    builder = SparkSession.builder.appName(app_name).config(map=dict(settings or {}))
    if master:
        builder = builder.master(master)
    spark = builder.getOrCreate()
    for key, value in get_unset_defaults(spark, DEFAULT_SETTINGS).items():
        spark.conf.set(key, value)
    return spark


def get_unset_defaults(
    spark: SparkSession, defaults: Mapping[str, str]
) -> dict[str, str]:
    """Return the entries in ``defaults`` that are not already set on the session."""
    return {
        key: value
        for key, value in defaults.items()
        if spark.conf.get(key, None) is None
    }


@contextmanager
def temporary_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override session settings. Holds a lock until exit, so keep the block short."""
    with _settings_lock:
        original_settings = {key: spark.conf.get(key, None) for key in settings}
        try:
            for key, value in settings.items():
                spark.conf.set(key, value)
            yield
        finally:
            for key, value in original_settings.items():
                if value is None:
                    spark.conf.unset(key)
                else:
                    spark.conf.set(key, value)


def runs_on_one_machine(spark: SparkSession) -> bool:
    """Return whether all tasks share the driver's local filesystem."""
    return spark.sparkContext.master.startswith("local")


def runs_in_one_process(spark: SparkSession) -> bool:
    """Return whether all tasks run in the driver JVM, as with ``local[8]``."""
    master = spark.sparkContext.master
    return master == "local" or master.startswith("local[")


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def hot_key_rows(spark: SparkSession) -> int:
    """Return the row count above which a key is treated as skewed and split across tasks."""
    return int(spark.conf.get(HOT_KEY_SETTING, "50000"))
