"""Fault injection helpers."""

from pathlib import Path

from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import assert_true, rand

from postflow.sources.tables import Table

FAILURE_MESSAGE = "failing on purpose"


def inject_task_failure(df: DataFrame) -> DataFrame:
    """Return a DataFrame that fails any task that reads one of its rows."""
    return df.where(assert_true(rand() > 1, FAILURE_MESSAGE).isNull())


def fail_first_attempts(df: DataFrame) -> DataFrame:
    """The same rows, but each task's first attempt dies after it has produced all of them."""

    def fail_once(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("this attempt is lost")

    return df.mapInArrow(fail_once, df.schema)


def fail_after_append(table: Table) -> None:
    """Patch ``append`` on this table instance to raise right after the rows are written."""
    original_append = table.append

    def append_and_fail(*args):
        original_append(*args)
        raise RuntimeError(FAILURE_MESSAGE)

    table.append = append_and_fail


def remove_last_batch_commit(progress_dir: Path | str) -> None:
    """Delete the last checkpoint commit to simulate a crash between batch write and commit."""
    commits_dir = Path(progress_dir) / "checkpoint" / "commits"
    last_batch_id = max(
        int(file.name) for file in commits_dir.iterdir() if file.name.isdigit()
    )
    for file in commits_dir.iterdir():
        if file.name.strip(".").split(".")[0] == str(last_batch_id):
            file.unlink()
