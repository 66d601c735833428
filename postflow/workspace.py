"""Materialize intermediate tables in the cluster's shared folder so they survive executor loss."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from postflow.filesystem import OwnFolders
from postflow.session import runs_on_one_machine

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_scoped_folders: ContextVar[OwnFolders | None] = ContextVar(
    "scoped_folders", default=None
)


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``.

    Only a session that runs on one machine may leave it unset, and then gets a temporary folder.
    """
    context = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or context.getCheckpointDir()
    if folder:
        return folder
    if not runs_on_one_machine(spark):
        raise ValueError(
            f"set {SHARED_FOLDER_SETTING} to a folder that every executor can reach"
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="postflow-"))
    return context.getCheckpointDir()


def new_work_path(spark: SparkSession, purpose: str) -> str:
    """Return a new path in the shared folder."""
    return (_scoped_folders.get() or _get_work_folders(spark)).new(purpose)


@contextmanager
def work_scope(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the work folders that this thread created inside the block.

    DataFrames built in the block may read from these folders, so write or collect them before exit.
    """
    folders = _get_work_folders(spark)
    reset_token = _scoped_folders.set(folders)
    try:
        yield
    finally:
        _scoped_folders.reset(reset_token)
        folders.release_all()


def materialize(rows: DataFrame, purpose: str) -> DataFrame:
    """Write ``rows`` to the shared folder and read them back.

    This truncates the lineage, avoids recomputation when several steps use the result, and gives
    the optimizer accurate size statistics.
    """
    return _write_and_read(rows, new_work_path(rows.sparkSession, purpose))


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` for the duration of the block. Lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


@dataclass(frozen=True)
class MaterializedFrame:
    """A materialized DataFrame with its row count and the metrics observed during the write."""

    rows: DataFrame
    count: int
    measures: dict


class IterationState:
    """The table that an iterative algorithm rewrites in every iteration.

    Each iteration is written to the shared folder and the previous one is then deleted, so only the
    most recently returned result is valid.
    """

    def __init__(self, spark: SparkSession, purpose: str):
        self._folders = OwnFolders(spark, new_work_path(spark, purpose))
        self._current: str | None = None

    def advance(self, rows: DataFrame, **measures: Column) -> MaterializedFrame:
        """Materialize the next iteration and compute ``measures`` in the same pass."""
        observation = Observation()
        measure_cols = [measure.alias(name) for name, measure in measures.items()]
        path = self._folders.new("step")
        stored_df = _write_and_read(
            rows.observe(observation, F.count("*").alias("_n"), *measure_cols), path
        )
        if self._current:
            self._folders.release(self._current)
        self._current = path
        metrics = observation.get
        return MaterializedFrame(stored_df, metrics.pop("_n"), metrics)


def materialize_counted(
    rows: DataFrame, purpose: str, **measures: Column
) -> MaterializedFrame:
    """Like :func:`materialize`, but also count rows and compute the aggregates in ``measures``."""
    return IterationState(rows.sparkSession, purpose).advance(rows, **measures)


def _get_work_folders(spark: SparkSession) -> OwnFolders:
    return OwnFolders(spark, f"{get_shared_folder(spark)}/postflow")


def _write_and_read(rows: DataFrame, path: str) -> DataFrame:
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
