"""Parquet tables with atomic, idempotent writes.

Each write goes to its own folder, ``batch-<first>-<last>-<label>-<attempt>``, and is committed once
Spark writes the ``_SUCCESS`` marker. A folder covers the batches numbered ``first`` to ``last`` and
supersedes the narrower folders within that range, which makes overwrites and compaction atomic.
A table supports one writer at a time and any number of readers.
"""

import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import accumulate
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, regexp_extract
from pyspark.sql.types import StructType

from postflow import filesystem
from postflow.operators.ranking import latest_per_key

# Number of folders merged into one at each compaction level.
COMPACTION_FAN_IN = 16
# Compacting append-only folders only reduces the file count, so it is skipped above this size.
MAX_APPENDED_BYTES_TO_MERGE = 64 << 30

_BATCH_FOLDER_PATTERN = r"batch-(\d+)-(\d+)-(\w*)-\w+"


class Table(Protocol):
    """The storage-independent table interface used by jobs."""

    def read(self) -> DataFrame:
        """Read all rows."""

    def append(self, rows: DataFrame, label: str = "") -> object:
        """Append rows. Streams pass a unique ``label`` per batch and reuse it on retries."""

    def replace(self, rows: DataFrame) -> None:
        """Overwrite all rows."""

    def compact(self) -> None:
        """Compact the table after an append, unless the backend does so automatically."""


def create_empty_df(spark: SparkSession, schema: str) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as empty."""
    null_struct = lit(None).cast(f"struct<{schema}>")
    return spark.range(1).select(null_struct.alias("row")).select("row.*").limit(0)


@dataclass(frozen=True)
class _BatchFolder:
    path: str
    first: int
    last: int
    label: str


class ParquetTable:
    """A Parquet table that supports appends and full overwrites."""

    _MERGING_DROPS_ROWS = False

    def __init__(self, spark: SparkSession, path: str, schema: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = schema
        self.columns = StructType.fromDDL(schema).names
        self._own_folders = filesystem.OwnFolders(spark, self.path)

    def read(self) -> DataFrame:
        """Return a snapshot of the table that is unaffected by later writes."""
        return self._combine(self._current())

    def is_new(self) -> bool:
        """Return whether the table has no committed writes."""
        return not self._committed()

    def n_writes(self) -> int:
        """Return the number of committed appends and overwrites."""
        return _next_batch_number(self._committed())

    def holds(self, label: str) -> bool:
        """Return whether a write with this label has been committed."""
        return any(folder.label == label for folder in self._committed())

    def append(self, rows: DataFrame, label: str = "") -> DataFrame:
        """Append rows and return them as stored. Skip the write if ``label`` is already committed."""
        committed = self._committed()
        existing = [
            f for f in committed if label and f.label == label and f.first == f.last
        ]
        batch_number = _next_batch_number(committed)
        return self._scan(
            existing[:1] or [self._write(rows, batch_number, batch_number, label)]
        )

    def replace(self, rows: DataFrame) -> None:
        """Overwrite all rows. Readers see the previous version until the write commits."""
        self.release_hidden()
        self._write(rows, 0, _next_batch_number(self._committed()))

    def compact(self) -> None:
        """Merge the newest folders once enough have accumulated.

        When called after every write, this keeps both the folder count and the write amplification
        logarithmic in the number of writes.
        """
        active = self._current()
        num_writes, span = _next_batch_number(active), 1
        while num_writes and num_writes % (span * COMPACTION_FAN_IN) == 0:
            span *= COMPACTION_FAN_IN
        candidates = [folder for folder in active if folder.first >= num_writes - span]
        if len(candidates) > 1 and self._worth_merging(candidates):
            self.release_hidden()
            self._write(
                self._combine(candidates).hint("rebalance"),
                candidates[0].first,
                candidates[-1].last,
            )

    def hidden_paths(self) -> list[str]:
        """List the superseded folders, which new readers ignore, for a retention job to delete."""
        return list_superseded_versions(self.spark, self.path)

    def release_hidden(self) -> None:
        """Delete the superseded folders written by this instance, as its next load would."""
        for path in self.hidden_paths():
            self._own_folders.release(path)

    def _worth_merging(self, folders: Sequence[_BatchFolder]) -> bool:
        cumulative_sizes = accumulate(
            filesystem.folder_size(self.spark, folder.path) for folder in folders
        )
        return self._MERGING_DROPS_ROWS or all(
            size <= MAX_APPENDED_BYTES_TO_MERGE for size in cumulative_sizes
        )

    def _combine(self, folders: Sequence[_BatchFolder]) -> DataFrame:
        """Combine consecutive folders, ordered oldest first, into one DataFrame."""
        return self._scan(folders)

    def _scan(self, folders: Sequence[_BatchFolder]) -> DataFrame:
        if not folders:
            return create_empty_df(self.spark, self.schema)
        return self.spark.read.schema(self.schema).parquet(
            *(folder.path for folder in folders)
        )

    def _write(
        self, rows: DataFrame, first: int, last: int, label: str = ""
    ) -> _BatchFolder:
        if not re.fullmatch(r"\w*", label, re.ASCII):
            raise ValueError(
                f"a label may only hold letters, digits and '_', not {label!r}"
            )
        path = self._own_folders.new(f"batch-{first:08d}-{last:08d}-{label}")
        writer = rows.select(*self.columns).write
        writer.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
        ).parquet(path)
        return _BatchFolder(path, first, last, label)

    def _committed(self) -> list[_BatchFolder]:
        return _list_committed_folders(self.spark, self.path)

    def _current(self) -> list[_BatchFolder]:
        return _get_active_folders(self._committed())


class UpsertTable(ParquetTable):
    """A merge-on-read table in which an appended row replaces the stored row with the same key.

    Keys must be non-null and unique within each write. Write cost depends on the batch size, not
    the table size; superseded rows are dropped on read and during compaction.
    """

    _MERGING_DROPS_ROWS = True

    def __init__(
        self, spark: SparkSession, path: str, schema: str, keys: Sequence[str]
    ):
        super().__init__(spark, path, schema)
        self.keys = list(keys)

    def _combine(self, folders: Sequence[_BatchFolder]) -> DataFrame:
        base_df = self._scan(folders[:1])
        if len(folders) <= 1:
            return base_df
        updates_df = self._scan(folders[1:])
        if len(folders) > 2:
            batch_number = regexp_extract(
                "_metadata.file_path", f"/{_BATCH_FOLDER_PATTERN}/[^/]+$", 2
            )
            versioned_df = updates_df.withColumn("_write", batch_number.cast("bigint"))
            updates_df = latest_per_key(versioned_df, self.keys, ["_write"]).drop(
                "_write"
            )
        return upsert(base_df, updates_df, self.keys)


class SummaryTable(ParquetTable):
    """A table of partial aggregates, which ``merge`` combines on read and during compaction.

    ``merge`` must preserve the table's columns, and each write must be pre-aggregated. Unlike a
    streaming aggregation, this needs no state, so events can arrive arbitrarily late.
    """

    _MERGING_DROPS_ROWS = True

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        merge: Callable[[DataFrame], DataFrame],
    ):
        super().__init__(spark, path, schema)
        self._merge = merge

    def add(self, rows: DataFrame, label: str = "") -> DataFrame:
        """Pre-aggregate ``rows`` with ``merge``, append the result and return it as stored."""
        return self.append(self._merge(rows), label)

    def _combine(self, folders: Sequence[_BatchFolder]) -> DataFrame:
        partials_df = self._scan(folders)
        return (
            self._merge(partials_df).select(*self.columns)
            if len(folders) > 1
            else partials_df
        )


def upsert(
    target_df: DataFrame, updates_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Upsert ``updates_df`` into ``target_df``. The target is not shuffled if few keys change."""
    unchanged_df = target_df.join(updates_df.select(*keys), list(keys), "left_anti")
    return unchanged_df.unionByName(updates_df).select(*target_df.columns)


def list_superseded_versions(spark: SparkSession, path: str) -> list[str]:
    """List the folders of the table at ``path`` superseded by an overwrite or compaction."""
    committed = _list_committed_folders(spark, path)
    active = _get_active_folders(committed)
    return [folder.path for folder in committed if folder not in active]


def _list_committed_folders(spark: SparkSession, path: str) -> list[_BatchFolder]:
    markers = filesystem.glob(spark, f"{path}/batch-*/_SUCCESS")
    matches = (
        re.fullmatch(_BATCH_FOLDER_PATTERN, marker.split("/")[-2]) for marker in markers
    )
    return [
        _BatchFolder(f"{path}/{m[0]}", int(m[1]), int(m[2]), m[3]) for m in matches if m
    ]


def _next_batch_number(folders: Sequence[_BatchFolder]) -> int:
    return max((folder.last for folder in folders), default=-1) + 1


def _get_active_folders(folders: Sequence[_BatchFolder]) -> list[_BatchFolder]:
    """Return the folders that have not been superseded, oldest first."""
    active: list[_BatchFolder] = []
    for folder in sorted(folders, key=lambda f: (f.first, -f.last, f.path)):
        if not active or folder.first > active[-1].last:
            active.append(folder)
    return active
