"""Change the number or size of a corpus's shards with minimal data movement.

A shard is a list of Parquet files. A minimum-cost flow determines how many bytes move from each
source shard to each target shard. Each transfer maps to a contiguous row range, and only files that
lose rows are rewritten. Text is never shuffled, and existing files are never modified or deleted.
"""

import re
from collections import Counter, defaultdict
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from typing import NamedTuple
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    broadcast,
    col,
    count,
    floor,
    octet_length,
    struct,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from postflow import filesystem
from postflow.llm.flow import Transfer, plan_min_cost_transfers
from postflow.llm.storage import store
from postflow.llm.tasks import unique_column_name

# A row's size is the byte length of its text plus this many bytes for its id.
BYTES_PER_ID = 8
# Per-file lookup tables are broadcast up to this many entries (roughly 100 MB).
MAX_BROADCAST_ENTRIES = 1_000_000
# Byte offsets are summed in buckets of this many rows, so no task processes a whole file or shard.
ROWS_PER_RUN = 1024


class ShardFile(NamedTuple):
    """A manifest entry: a file's URI, shard, row count and data size in bytes."""

    uri: str
    shard: int
    n_rows: int
    n_bytes: int


def row_size() -> Column:
    """Return a row's logical size in bytes. A null text contributes zero bytes."""
    return zeroifnull(octet_length("text")).cast("bigint") + BYTES_PER_ID


@dataclass(frozen=True)
class Shards:
    """A sharded table with a ``text`` column. Each shard holds the rows of its files, in order."""

    spark: SparkSession
    schema: StructType
    files: tuple[ShardFile, ...]

    @classmethod
    def of_files(cls, spark: SparkSession, path: str) -> "Shards":
        """Load a Parquet file or flat directory as one shard per non-empty file, sorted by name."""
        df = spark.read.option("recursiveFileLookup", True).parquet(path)
        files = [
            ShardFile(uri, shard, *stats)
            for shard, (uri, *stats) in enumerate(_collect_file_stats(df))
        ]
        if len({file.uri.rpartition("/")[0] for file in files}) > 1:
            raise ValueError(
                f"{path} has subfolders, whose names would be lost as columns"
            )
        return cls(spark, df.schema, tuple(files))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Shards":
        """Load a manifest written by :meth:`save`."""
        manifest = filesystem.read_json(spark, path)
        files = tuple(ShardFile(*entry) for entry in manifest["files"])
        return cls(spark, StructType.fromJson(manifest["schema"]), files)

    def save(self, path: str) -> None:
        """Write the manifest to a new file."""
        manifest = {"schema": self.schema.jsonValue(), "files": self.files}
        filesystem.write_json(self.spark, path, manifest)

    def sizes(self) -> Counter[int]:
        """Return the size of each shard in bytes."""
        sizes = Counter()
        for file in self.files:
            sizes[file.shard] += file.n_bytes
        return sizes

    def equal_capacities(self, n_shards: int) -> list[int]:
        """Split the total size into ``n_shards`` capacities that differ by at most one byte."""
        base_size, remainder = divmod(self.sizes().total(), n_shards)
        return [base_size + (shard < remainder) for shard in range(n_shards)]

    def read(self) -> DataFrame:
        """Read all rows, adding or replacing ``shard`` and ``slot`` (row index in the shard)."""
        entries, next_slot = [], Counter()
        for file in self.files:
            entries.append((file.uri, file.shard, next_slot[file.shard]))
            next_slot[file.shard] += file.n_rows
        rows = self._scan(self.files)
        joined_df, entry_col = _join_file_entries(
            rows, entries, "uri string, shard int, first_slot bigint"
        )
        slot = col(entry_col).first_slot + _file_row_index(rows)
        return joined_df.withColumns(
            {"shard": col(entry_col).shard, "slot": slot}
        ).drop(entry_col)

    def reshard(self, capacities: Sequence[int], output_dir: str) -> "Shards":
        """Redistribute the rows into one shard per capacity (in bytes).

        New files are written to ``output_dir``, which must not exist yet. Rows are never split:
        each is assigned to the transfer containing its midpoint, so a shard can deviate from its
        capacity by half a row at each end of a row range. All rows and columns are preserved
        regardless of content, including duplicates. A shard may be empty, and an empty table stays
        empty.
        """
        row_ranges = self._blocks(plan_min_cost_transfers(self.sizes(), capacities))
        unchanged_files = [file for file in self.files if file.uri not in row_ranges]
        if not row_ranges:
            return self

        rows = self._scan(file for file in self.files if file.uri in row_ranges)
        entry_type = "uri string, blocks array<struct<first_row bigint, shard int>>"
        joined_df, entry_col = _join_file_entries(
            rows, list(row_ranges.items()), entry_type
        )
        candidate_ranges = F.filter(
            col(entry_col).blocks, lambda r: r.first_row <= _file_row_index(rows)
        )
        shard_col = unique_column_name(rows, "shard")
        assigned_df = joined_df.withColumn(
            shard_col, array_max(candidate_ranges).shard
        ).drop(entry_col)
        assigned_df.write.partitionBy(shard_col).parquet(output_dir)

        reader = self.spark.read.schema(self.schema).option("recursiveFileLookup", True)
        new_files = [
            ShardFile(uri, int(uri.split("/")[-2].rpartition("=")[2]), *stats)
            for uri, *stats in _collect_file_stats(reader.parquet(output_dir))
        ]
        return Shards(self.spark, self.schema, (*unchanged_files, *new_files))

    def _blocks(self, transfers: list[Transfer]) -> dict[str, list[tuple[int, int]]]:
        """Map each file that must be rewritten to its row ranges, as (first row, target shard)."""
        byte_ranges = _assign_file_ranges(self.files, transfers)
        row_ranges = {
            uri: ranges for uri, ranges in byte_ranges.items() if len(ranges) == 1
        }
        split_files = {
            uri: ranges for uri, ranges in byte_ranges.items() if len(ranges) > 1
        }
        if split_files:
            rows = self._scan(file for file in self.files if file.uri in split_files)
            for uri, shard, first_row in _find_range_start_rows(
                rows, split_files
            ).collect():
                row_ranges.setdefault(uri, []).append((first_row, shard))
        return {
            file.uri: row_ranges[file.uri]
            for file in self.files
            if row_ranges[file.uri] != [(0, file.shard)]
        }

    def _scan(self, files: Iterable[ShardFile]) -> DataFrame:
        paths = [
            re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", unquote(file.uri)) for file in files
        ]
        return self.spark.read.schema(self.schema).parquet(*paths)


def _assign_file_ranges(
    files: Sequence[ShardFile], transfers: list[Transfer]
) -> dict[str, list[tuple[int, int]]]:
    """Split each shard's transfers into per-file byte ranges, as (first byte, target shard)."""
    pending = defaultdict(list)
    for transfer in reversed(transfers):
        pending[transfer.source].append(transfer)
    byte_ranges = defaultdict(list)
    for file in files:
        offset = 0
        while offset < file.n_bytes:
            transfer = pending[file.shard].pop()
            byte_ranges[file.uri].append((offset, transfer.target))
            offset += transfer.n_bytes
            if offset > file.n_bytes:
                pending[file.shard].append(
                    transfer._replace(n_bytes=offset - file.n_bytes)
                )
    return byte_ranges


def _find_range_start_rows(
    rows: DataFrame, byte_ranges: dict[str, list[tuple[int, int]]]
) -> DataFrame:
    """For each byte range of a file, find the first row whose midpoint falls within it."""
    sizes_df = rows.select(_file_uri(rows), _file_row_index(rows), row_size()).toDF(
        "uri", "row", "size"
    )
    bucketed_df = store(sizes_df, "row-sizes").rows.withColumn(
        "run", floor(col("row") / ROWS_PER_RUN)
    )
    buckets = bucketed_df.groupBy("uri", "run")
    preceding_window = (
        Window.partitionBy("uri")
        .orderBy("run")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    bucket_offsets = buckets.agg(F.sum("size").alias("size")).select(
        "uri", "run", zeroifnull(F.sum("size").over(preceding_window)).alias("start")
    )
    ranges_df = _build_file_lookup(
        rows.sparkSession,
        list(byte_ranges.items()),
        "uri string, shares array<struct<first_byte bigint, shard int>>",
    )
    bucket_window = Window.partitionBy("uri", "run").orderBy("row")
    midpoint = col("start") + F.sum("size").over(bucket_window) - col("size") / 2
    matched_range = array_max(
        F.filter("shares", lambda r: r.first_byte <= col("middle"))
    )
    return (
        bucketed_df.join(bucket_offsets, ["uri", "run"])
        .withColumn("middle", midpoint)
        .join(ranges_df, xxhash64("uri") == col("file"))
        .groupBy("uri", matched_range.shard)
        .agg(F.min("row"))
    )


def _collect_file_stats(rows: DataFrame) -> list[tuple[str, int, int]]:
    """Collect each file's URI, row count and data size in bytes.

    The result is no longer than the file listing that Spark already uses to plan the scan.
    """
    return sorted(
        rows.groupBy(_file_uri(rows)).agg(count("*"), F.sum(row_size())).collect()
    )


def _join_file_entries(
    rows: DataFrame, entries: list[tuple], entry_type: str
) -> tuple[DataFrame, str]:
    """Join each row to its file's entry as a struct; return the result and that column's name."""
    entry_col = unique_column_name(rows, "entry")
    lookup_df = _build_file_lookup(rows.sparkSession, entries, entry_type).select(
        struct("*").alias(entry_col)
    )
    return (
        rows.join(lookup_df, xxhash64(_file_uri(rows)) == col(entry_col).file),
        entry_col,
    )


def _build_file_lookup(
    spark: SparkSession, entries: list[tuple], entry_type: str
) -> DataFrame:
    """Build a lookup table that replaces the long ``uri`` with a hashed join key, ``file``."""
    schema = to_arrow_schema(StructType.fromDDL(entry_type))
    df = spark.createDataFrame(
        pa.Table.from_struct_array(pa.array(entries, pa.struct(schema)))
    )
    df = df.withColumn("file", xxhash64("uri")).drop("uri")
    return broadcast(df) if len(entries) <= MAX_BROADCAST_ENTRIES else df


def _file_uri(rows: DataFrame) -> Column:
    return rows.metadataColumn("_metadata").file_path


def _file_row_index(rows: DataFrame) -> Column:
    return rows.metadataColumn("_metadata").row_index
