import os

import pytest
from pyspark.sql import SparkSession

from postflow.llm.buckets import FAN_OUT_SETTING, RECORDS_SETTING
from postflow.session import HOT_KEY_SETTING


@pytest.fixture(scope="session")
def crowded_spark(spark) -> SparkSession:
    """A session with low limits, so small inputs yield hot keys, many buckets and multiple hops."""
    session = spark.newSession()
    session.conf.set(HOT_KEY_SETTING, "20")
    session.conf.set(RECORDS_SETTING, "64")
    session.conf.set(FAN_OUT_SETTING, "4")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "50")
    session.conf.set("spark.sql.shuffle.partitions", "3")
    return session


@pytest.fixture(scope="session")
def small_sample_dir(sample_dir) -> str:
    return os.path.join(os.path.dirname(sample_dir), "sf0.001")
