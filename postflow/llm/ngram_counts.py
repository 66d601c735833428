"""Unpruned word and n-gram counts for a Kneser-Ney model.

Each order needs one hash aggregation. Its distinct n-grams produce the input records for the next
lower order: a continuation count for the suffix, and the n-gram's count for the context. These sums
are pre-aggregated before the shuffle, so frequent words and contexts do not cause task skew.
"""

from collections.abc import Callable, Sequence
from contextlib import ExitStack
from dataclasses import dataclass
from functools import partial
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import length, zeroifnull

from postflow import filesystem
from postflow.llm.arrays import GOLDEN_RATIO_64, hash_columns, lengths_to_offsets
from postflow.llm.buckets import BLOCK_SCHEMA, Buckets, add_up
from postflow.llm.hash_arrays import HashArrays, MappedFolder, share_with_workers
from postflow.llm.storage import collect_metrics
from postflow.llm.task_files import whole_file
from postflow.llm.tasks import Batches, map_batches, text_bytes, text_slices
from postflow.llm.words import split_words
from postflow.workspace import new_work_path

# Id 0 is reserved for unknown words. Ids for words and the end-of-text token start at 2.
START_ID = 1
SLICE_BYTES = 4 << 20

_END_HASH = GOLDEN_RATIO_64
# Estimates used only for bucket sizing: bytes of text per word record emitted by a slice, and
# records per unigram received from the next higher order.
_BYTES_PER_WORD_RECORD = 16
_RECORDS_PER_UNIGRAM = 8
# Each order is processed in up to 2 ** _MAX_WAVE_BITS waves. Each wave frees its input and shuffle
# files, which keeps scratch space below the size of the model.
_MAX_WAVE_BITS = 3
_MIN_BITS_PER_WAVE = 5
_COUNT_STATS = ("distinct", "total", "once", "twice", "three_times", "four_times")
_COUNT_STATS_SCHEMA = ", ".join(f"`{name}` bigint" for name in _COUNT_STATS)
_BLOCK_ARROW_SCHEMA = pa.schema({"bucket": pa.int32(), "block": pa.binary()})
# Blocks are already compressed and unique, so compression and dictionary encoding would not help.
_PLAIN_PARQUET_OPTIONS = {
    "compression": "none",
    "use_dictionary": False,
    "write_statistics": False,
}


@dataclass(frozen=True)
class CountTable:
    """A stored table with its distinct count, total count, and the frequencies of counts 1 to 4."""

    table: HashArrays
    distinct: int
    total: int
    counts_of_counts: tuple[int, ...]


def hash_tokens(texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Return token hashes (lowercased words plus an end-of-text token) and per-text offsets."""
    words = split_words(texts, fold_case=True)
    hashes = np.insert(words.hashes, words.offsets[1:], _END_HASH)
    return hashes, lengths_to_offsets(np.diff(words.offsets) + 1)


def count_words(documents: DataFrame, folder: str) -> CountTable:
    """Store each token's count and id. Frequent tokens get small ids, which compress well."""
    spark = documents.sparkSession
    texts = documents.select(text_bytes())
    (n_bytes,) = texts.agg(zeroifnull(F.sum(length("text") + 1))).first()
    n_records = n_bytes / _BYTES_PER_WORD_RECORD
    buckets = Buckets.sized(spark, n_records, itemgetter(0), partial(add_up, n_keys=1))
    table = HashArrays("words", buckets.bits, width=2)

    def emit_word_counts(batches: Batches) -> Batches:
        for batch in batches:
            for _, chunk in text_slices(batch["text"], SLICE_BYTES):
                hashes, _ = hash_tokens(chunk)
                yield buckets.deal(np.stack([hashes, np.ones_like(hashes)]))

    def write_vocab_shard(shard: int, records: np.ndarray) -> pa.RecordBatch:
        hashes, counts = add_up(records, n_keys=1)
        ranks = np.argsort(np.lexsort((hashes, ~counts))).astype(np.uint64)
        ids = (ranks << table.bits | shard) + START_ID + 1
        table.write(folder, shard, hashes, np.stack([counts, ids]))
        return pa.record_batch(_compute_count_stats(counts, n_rows=1))

    blocks = map_batches(texts, emit_word_counts, BLOCK_SCHEMA)
    distinct, total, *counts_of_counts = _sum_count_stats(
        buckets.gather(blocks, write_vocab_shard, _COUNT_STATS_SCHEMA, 2)
    )
    return CountTable(table, distinct, total, tuple(counts_of_counts))


def count_ngrams(
    documents: DataFrame, words: CountTable, words_folder: str, order: int, folder: str
) -> list[CountTable]:
    """Write count tables for orders 1 to ``order``, keyed by the hash of each n-gram's token ids.

    Highest-order n-grams and those that start a text use raw occurrence counts. All others use
    continuation counts (the number of distinct preceding tokens). Below the highest order, each
    entry also stores statistics for the n-grams that extend it: their total count, and how many
    have a count of 1, 2 and 3+.
    """
    spark = documents.sparkSession
    texts = documents.select(text_bytes())
    words_path = share_with_workers(spark, words_folder)
    scratch = filesystem.OwnFolders(spark, new_work_path(spark, "n-grams"))
    stages = [_Stage.of(spark, n, order, words, scratch) for n in range(order, 0, -1)]
    top_order_buckets = stages[0].buckets
    write_blocks = stages[0].sender("texts")

    def emit_ngram_counts(batches: Batches) -> Batches:
        files = MappedFolder(words_path())
        for batch in batches:
            for _, chunk in text_slices(batch["text"], SLICE_BYTES):
                hashes, offsets = hash_tokens(chunk)
                yield top_order_buckets.deal(
                    _padded_ngrams(words.table.find(files, hashes)[1], offsets, order)
                )

    collect_metrics(
        map_batches(
            texts,
            lambda batches: write_blocks(emit_ngram_counts(batches)),
            "bucket int",
        ),
        n=F.count("*"),
    )
    count_tables = [
        stage.run(folder, lower) for stage, lower in zip(stages, [*stages[1:], None])
    ]
    scratch.release_all()
    return count_tables[::-1]


@dataclass(frozen=True)
class _Stage:
    """Aggregation stage for one n-gram order. Input is staged in ``inbox``, one folder per wave."""

    spark: SparkSession
    n: int
    buckets: Buckets
    table: HashArrays
    scratch: filesystem.OwnFolders
    inbox: str

    @classmethod
    def of(
        cls,
        spark: SparkSession,
        n: int,
        order: int,
        words: CountTable,
        scratch: filesystem.OwnFolders,
    ) -> "_Stage":
        n_records = words.total
        if n == 1:
            n_records = min(n_records, _RECORDS_PER_UNIGRAM * words.distinct)
        hash_fn = partial(_hash_ngram_ids, n=n)
        combine_fn = partial(add_up, n_keys=n)
        buckets = Buckets.sized(spark, n_records, hash_fn, combine_fn)
        table = HashArrays(f"{n}-grams", buckets.bits, width=1 if n == order else 5)
        return cls(spark, n, buckets, table, scratch, scratch.new(table.name))

    @property
    def wave_bits(self) -> int:
        spare_bits = max(self.buckets.bits - _MIN_BITS_PER_WAVE, 0)
        return min(spare_bits, _MAX_WAVE_BITS, self.buckets.first_bits)

    def sender(self, job_name: str) -> Callable[[Batches], Batches]:
        """Return a function that the tasks of ``job_name`` use to write blocks to ``inbox``."""
        staging_path = filesystem.qualify_path(self.spark, self.inbox)
        stems = [
            f"{staging_path}/wave={wave}/{job_name}"
            for wave in range(1 << self.wave_bits)
        ]
        return partial(_write_blocks, stems, self.buckets.first_bits - self.wave_bits)

    def run(self, folder: str, lower: "_Stage | None") -> CountTable:
        """Aggregate the staged records into this order's table and stage input for ``lower``.

        Each wave's input is released once it has been processed.
        """
        reduce_fn = partial(
            _store_shard, self.n, self.table, folder, lower and lower.buckets
        )
        schema = f"bucket int, {_COUNT_STATS_SCHEMA}" if lower else _COUNT_STATS_SCHEMA
        n_fields = self.n + self.table.width
        shards_per_wave = 1 << self.buckets.bits - self.wave_bits
        wave_stats = []
        for wave in range(1 << self.wave_bits):
            blocks = self.spark.read.schema(BLOCK_SCHEMA).parquet(
                f"{self.inbox}/wave={wave}"
            )
            wave_shards = range(wave * shards_per_wave, (wave + 1) * shards_per_wave)
            write_blocks = lower.sender(f"wave-{wave}") if lower else iter
            reduced = self.buckets.gather(
                blocks, reduce_fn, schema, n_fields, wave_shards, write_blocks
            )
            wave_stats.append(_sum_count_stats(reduced))
            self.scratch.release_part(self.inbox, f"wave={wave}")
        distinct, total, *counts_of_counts = map(sum, zip(*wave_stats))
        return CountTable(self.table, distinct, total, tuple(counts_of_counts))


def _write_blocks(stems: list[str], bits_per_wave: int, batches: Batches) -> Batches:
    """Write a task's blocks to one Parquet file per wave, and yield the remaining columns.

    Files are named by partition id, so a retried task overwrites the previous attempt's output.
    """
    partition = TaskContext.get().partitionId()
    with ExitStack() as stack:
        files = [
            stack.enter_context(whole_file(f"{stem}-{partition}.parquet"))
            for stem in stems
        ]
        writers = [
            stack.enter_context(
                pq.ParquetWriter(file, _BLOCK_ARROW_SCHEMA, **_PLAIN_PARQUET_OPTIONS)
            )
            for file in files
        ]
        for batch in batches:
            waves = batch["bucket"].to_numpy() >> bits_per_wave
            for wave in np.unique(waves):
                writers[wave].write_batch(
                    batch.select(_BLOCK_ARROW_SCHEMA.names).filter(waves == wave)
                )
            yield batch.drop_columns("block")


def _store_shard(
    n: int,
    table: HashArrays,
    folder: str,
    lower: Buckets | None,
    shard: int,
    records: np.ndarray,
) -> pa.RecordBatch:
    """Write one shard and return its count statistics and any records for the next lower order."""
    records = add_up(records, n_keys=n)
    # An n-gram with two start tokens only carries the count of a shorter n-gram that begins a text.
    is_padded = records[1] == START_ID if n > 1 else np.zeros(records.shape[1], bool)
    unpadded = records.compress(~is_padded, axis=1)
    table.write(folder, shard, _hash_ngram_ids(unpadded, n), unpadded[n:])
    counts = unpadded[n]
    if lower is None:
        return pa.record_batch(_compute_count_stats(counts, n_rows=1))

    lower_order_records = np.zeros((n + 4, records.shape[1] + len(counts)), np.uint64)
    suffixes, contexts = np.split(lower_order_records, [records.shape[1]], axis=1)
    suffixes[: n - 1], suffixes[n - 1] = records[1:n], np.where(
        is_padded, records[n], 1
    )
    contexts[: n - 1], contexts[n] = unpadded[: n - 1], counts
    contexts[n + 1 :] = counts == 1, counts == 2, counts > 2
    blocks = lower.deal(lower_order_records)
    return pa.record_batch(
        dict(zip(blocks.schema.names, blocks.columns))
        | _compute_count_stats(counts, len(blocks))
    )


def _padded_ngrams(ids: np.ndarray, offsets: np.ndarray, n: int) -> np.ndarray:
    """Build the n-gram ending at each token, left-padded with start tokens, with a count of 1."""
    padded_ids = np.insert(ids, np.repeat(offsets[:-1], n - 1), START_ID)
    ends = np.flatnonzero(padded_ids != START_ID)
    return np.stack(
        [*(padded_ids[ends - lag] for lag in reversed(range(n))), np.ones_like(ids)]
    )


def _hash_ngram_ids(records: np.ndarray, n: int) -> np.ndarray:
    return hash_columns(records[:n])


def _compute_count_stats(counts: np.ndarray, n_rows: int) -> dict[str, np.ndarray]:
    """Return the ``_COUNT_STATS`` columns, with values in the first row and zeros in the rest."""
    counts_of_counts = [np.count_nonzero(counts == count) for count in (1, 2, 3, 4)]
    columns = np.zeros((len(_COUNT_STATS), n_rows), np.int64)
    columns[:, :1] = np.int64(
        [np.count_nonzero(counts), int(counts.sum()), *counts_of_counts]
    )[:, None]
    return dict(zip(_COUNT_STATS, columns))


def _sum_count_stats(stats_df: DataFrame) -> list[int]:
    sums = collect_metrics(
        stats_df, **{name: zeroifnull(F.sum(name)) for name in _COUNT_STATS}
    )
    return [sums[name] for name in _COUNT_STATS]
