"""The database in which plans store their relational tables."""

import logging
import os
import uuid
from urllib.parse import urlparse

from pyspark.sql import SparkSession

from postflow import filesystem
from postflow.session import runs_in_one_process
from postflow.sources.relational import Database
from postflow.workspace import new_work_path

DATABASE_SETTING = "spark.postflow.jdbc.url"

# With its small default sizes, Derby spends a third of bulk load time on its transaction log.
_EMBEDDED_SETTINGS = {
    "derby.storage.logBufferSize": 1 << 20,
    "derby.storage.logSwitchInterval": 16 << 20,
    "derby.storage.checkpointInterval": 128 << 20,
}

_log = logging.getLogger(__name__)


def get_work_database(spark: SparkSession) -> Database | None:
    """Return the database at ``spark.postflow.jdbc.url``, or else a new embedded one if possible.

    An embedded database is accessible from only one process. On a cluster with no database
    configured, this returns None and the caller falls back to Parquet.
    """
    url = spark.conf.get(DATABASE_SETTING, None)
    if url:
        return Database(url)
    db_uri = urlparse(filesystem.qualify_path(spark, new_work_path(spark, "database")))
    if runs_in_one_process(spark) and db_uri.scheme == "file":
        os.makedirs(db_uri.path)
        # Derby would otherwise write its log to the working directory.
        settings = _EMBEDDED_SETTINGS | {
            "derby.stream.error.file": f"{db_uri.path}/derby.log"
        }
        for name, value in settings.items():
            spark._jvm.java.lang.System.getProperties().putIfAbsent(name, str(value))
        return Database.embedded(f"{db_uri.path}/data")
    _log.warning(
        "%s is not set, so Parquet takes the place of a database", DATABASE_SETTING
    )
    return None


def generate_table_name(prefix: str) -> str:
    """Return a table name with a random suffix, so that it is unique across runs."""
    return f"{prefix}_{uuid.uuid4().hex[:12]}"
