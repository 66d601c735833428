"""Ad hoc SQL queries over any of the tables."""

from collections.abc import Callable, Mapping
from typing import Any

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession


def run_sql(
    spark: SparkSession,
    query: str,
    tables: Mapping[str, DataFrame],
    parameters: Mapping[str, Any] | None = None,
) -> DataFrame:
    """Register ``tables`` as temporary views and run ``query`` with named ``parameters``.

    Parameters are bound as values, never interpolated into the SQL. The tables may come from
    different sources, so one query can join a database, the document store and the topic.
    """
    for name, table in tables.items():
        table.createOrReplaceTempView(name)
    return spark.sql(query, args=dict(parameters or {}))


def run_sql_with_lazy_tables(
    spark: SparkSession,
    query: str,
    readers: Mapping[str, Callable[[], DataFrame]],
    parameters: Mapping[str, Any] | None = None,
) -> DataFrame:
    """Call :func:`run_sql`, loading each table only when Spark reports it as unresolved.

    A table name that only appears in an alias, literal, comment or CTE name triggers no load.
    """
    pending_readers, tables = dict(readers), {}
    for name in pending_readers:
        spark.catalog.dropTempView(name)
    while True:
        try:
            return run_sql(spark, query, tables, parameters)
        except AnalysisException as error:
            name = (
                (error.getMessageParameters() or {})
                .get("relationName", "")
                .strip("`")
                .lower()
            )
            if (
                error.getCondition() != "TABLE_OR_VIEW_NOT_FOUND"
                or name not in pending_readers
            ):
                raise
        tables = {name: pending_readers.pop(name)()}
