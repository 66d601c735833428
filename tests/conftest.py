import os
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.java_gateway import ensure_callback_server_started
from pyspark.sql import SparkSession

from postflow.session import HOT_KEY_SETTING, build_session
from tests import odd_tables
from tests.samples import SCHEMAS, write_rows


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    """A local session that retries each failed task once, to mimic a cluster."""
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.python.sql.dataFrameDebugging.enabled": "false",
        "spark.sql.codegen.cache.maxEntries": "5000",
        "spark.sql.artifact.isolation.enabled": "false",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
    }
    session = build_session("postflow-tests", "local[*,2]", settings)
    session.sparkContext.setLogLevel("OFF")
    # PySpark starts the callback server on the first foreachBatch, but that is not thread-safe.
    ensure_callback_server_started(session.sparkContext._gateway)
    return session


@pytest.fixture(scope="session")
def strained_spark(spark) -> SparkSession:
    """A session that forces large-table code paths on small data, in a time zone far from UTC."""
    session = spark.newSession()
    session.conf.set(HOT_KEY_SETTING, "20")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", "3")
    session.conf.set("spark.sql.session.timeZone", "Asia/Kathmandu")
    return session


@pytest.fixture(params=["true", "false"], ids=["ansi", "not_ansi"])
def spark_in_both_modes(spark, request) -> SparkSession:
    session = spark.newSession()
    session.conf.set("spark.sql.ansi.enabled", request.param)
    return session


def _get_data_dir(scale: str) -> str:
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.fail(
            f"set TEST_DATA_DIR to the folder that holds {scale}", pytrace=False
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return _get_data_dir("sf0.01")


@pytest.fixture(scope="session")
def large_sample_dir() -> str:
    return _get_data_dir("sf0.1")


@pytest.fixture(scope="session")
def odd_rows() -> dict[str, list[dict]]:
    return odd_tables.generate_tables()


@pytest.fixture(scope="session")
def odd_dir(spark, odd_rows, tmp_path_factory) -> str:
    folder = tmp_path_factory.mktemp("odd")
    for table, rows in odd_rows.items():
        for part in range(2):
            write_rows(folder / f"{table}.parquet", rows[part::2], SCHEMAS[table])
    return str(folder)


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory) -> str:
    folder = tmp_path_factory.mktemp("empty")
    for table, schema in SCHEMAS.items():
        write_rows(folder / f"{table}.parquet", [], schema)
    return str(folder)


@pytest.fixture(scope="session")
def finished_cases() -> dict:
    return {}


@pytest.fixture
def side_by_side(request, finished_cases):
    """Run all selected cases of a parametrized test concurrently, reporting each separately.

    Query planning dominates job time on small tables, so this eliminates most of the runtime.
    """

    def run_concurrently(test_fn):
        if request.node not in finished_cases:
            cases = [
                item
                for item in request.session.items
                if item.function is request.function
            ]
            with ThreadPoolExecutor(6) as pool:
                for case in cases:
                    finished_cases[case] = pool.submit(test_fn, **case.callspec.params)
        finished_cases[request.node].result()

    return run_concurrently
