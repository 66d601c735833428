"""Lookup tables from 64-bit hashes to a few counts, stored as memory-mapped sorted arrays.

A table is sharded into files by the leading bits of the hash. There are few distinct rows of
counts, so each file dictionary-encodes them and an entry takes eight bytes: the hash suffix, with
its low bits replaced by the row index. This gives lookups a false-positive rate of about 1e-9.
"""

import os
from collections.abc import Callable
from dataclasses import dataclass
from functools import lru_cache
from itertools import pairwise
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import SparkSession

from postflow.llm.arrays import (
    hash_columns,
    factorize_hashes,
    run_offsets,
    search_hashes,
    sorted_distinct,
)
from postflow.llm.task_files import LOCAL_FILE_SCHEME, whole_file

# Well below the Linux limit on memory mappings per process.
MAX_MAPPED_FILES = 16_384


@dataclass(frozen=True)
class HashArrays:
    """The lookup table ``name``, with ``width`` counts per hash, in up to ``2 ** bits`` files."""

    name: str
    bits: int
    width: int

    def write(
        self, folder: str, shard: int, hashes: np.ndarray, counts: np.ndarray
    ) -> None:
        """Write the distinct ``hashes`` of one ``shard``, each with its column of ``counts``.

        The write is atomic and idempotent across task retries.
        """
        row_hashes = hash_columns(counts)
        distinct = sorted_distinct(row_hashes)
        row_indices = distinct.searchsorted(row_hashes)
        rows = np.empty((len(distinct), self.width), np.uint64)
        rows[row_indices] = counts.T
        entries = hashes << self.bits & ~_row_index_mask(
            len(rows)
        ) | row_indices.astype(np.uint64)
        content = np.concatenate(
            [np.uint64([len(entries)]), np.sort(entries), rows.ravel()]
        )
        with whole_file(f"{folder}/{self.name}-{shard}") as file:
            file.write(content.astype("<u8", copy=False).data)

    def find(self, files: "MappedFolder", hashes: np.ndarray) -> np.ndarray:
        """Look up a column of counts for each hash. Missing hashes get all zeros."""
        distinct, codes = factorize_hashes(hashes)
        shards = distinct >> 64 - self.bits
        suffixes = distinct << self.bits
        counts = np.zeros((len(distinct), self.width), np.uint64)
        for start, stop in pairwise(run_offsets(shards).tolist()):
            content = files.content(f"{self.name}-{shards[start]}")
            n_entries = int(content[0])
            if not n_entries:
                continue
            entries = content[1 : 1 + n_entries]
            rows = content[1 + n_entries :]
            mask = _row_index_mask(len(rows) // self.width)
            lookup_keys = suffixes[start:stop] & ~mask
            row_indices = (
                entries.take(search_hashes(entries, lookup_keys), mode="clip")
                ^ lookup_keys
            )
            hits = np.flatnonzero(row_indices <= mask)
            counts[start + hits] = rows.reshape(-1, self.width).take(
                row_indices[hits], axis=0
            )
        return np.ascontiguousarray(counts.T).take(codes, axis=1)


class MappedFolder:
    """A task's cache of memory-mapped local files. Workers on a node share the mapped pages."""

    def __init__(self, path: str):
        @lru_cache(MAX_MAPPED_FILES)
        def mmap_file(name: str) -> np.ndarray:
            with pa.memory_map(os.path.join(path, name)) as file:
                return np.frombuffer(file.read_buffer(), "<u8")

        self.content = mmap_file


def share_with_workers(
    spark: SparkSession, folder: str, copy: bool = False
) -> Callable[[], str]:
    """Return a function that resolves the fully qualified ``folder`` to a worker's local path.

    Files on a mounted file system are memory-mapped in place. For any other storage, or with
    ``copy``, Spark first copies the folder to every node, so each needs enough disk space for it.
    """
    if folder.startswith(LOCAL_FILE_SCHEME) and not copy:
        return lambda: folder.removeprefix(LOCAL_FILE_SCHEME)
    spark.sparkContext.addFile(quote(folder, safe=":/@"), recursive=True)
    return lambda: SparkFiles.get(os.path.basename(folder))


def _row_index_mask(n_rows: int) -> np.uint64:
    return np.uint64((1 << n_rows.bit_length()) - 1)
