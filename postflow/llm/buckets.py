"""Hash partitioning for billions of small integer records, packed into one block per Spark row.

Shuffling a Spark row costs about a microsecond and twenty bytes, which is too expensive with one
record per word of a corpus. Records are stored as the columns of a uint64 matrix.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import groupby, pairwise, starmap
from operator import itemgetter

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, pmod, spark_partition_id

from postflow.llm.arrays import (
    hash_columns,
    lengths_to_offsets,
    run_offsets,
    sort_hashes,
)
from postflow.llm.tasks import Batches, map_batches

BLOCK_SCHEMA = "bucket int, block binary"

RECORDS_SETTING = "spark.postflow.llm.recordsPerBucket"
FAN_OUT_SETTING = "spark.postflow.llm.fanOutBits"

_BUCKETS_PER_TASK = 16


@dataclass(frozen=True)
class Buckets:
    """Partitions records into ``2 ** bits`` buckets by the leading bits of ``hash_of(records)``.

    ``combine`` is a map-side combiner that runs before every shuffle. It must leave only a few
    records per hash.

    Each task partitions by at most ``fan_out_bits`` bits, so blocks stay large regardless of the
    bucket count. Additional bits need additional shuffles: three reach 16 million buckets.
    """

    bits: int
    fan_out_bits: int
    records_per_bucket: int
    hash_of: Callable[[np.ndarray], np.ndarray]
    combine: Callable[[np.ndarray], np.ndarray]

    @classmethod
    def sized(
        cls,
        spark: SparkSession,
        n_records: float,
        hash_of: Callable[[np.ndarray], np.ndarray],
        combine: Callable[[np.ndarray], np.ndarray],
    ) -> "Buckets":
        """Create enough buckets for about ``n_records``, based on the session config."""
        conf = spark.conf
        per_bucket = int(conf.get(RECORDS_SETTING, "524288"))
        bits = (max(1, math.ceil(n_records / per_bucket)) - 1).bit_length()
        return cls(
            bits, int(conf.get(FAN_OUT_SETTING, "8")), per_bucket, hash_of, combine
        )

    @property
    def first_bits(self) -> int:
        """The number of ``bucket`` bits that :meth:`deal` uses for the first shuffle."""
        return min(self.bits, self.fan_out_bits)

    def deal(self, records: np.ndarray, bits: int | None = None) -> pa.RecordBatch:
        """Combine the records, partition them and pack them into ``BLOCK_SCHEMA`` rows."""
        bits = self.first_bits if bits is None else bits
        records = self.combine(records)
        buckets = (self.hash_of(records) >> 64 - bits).astype(
            np.min_scalar_type((1 << bits) - 1)
        )
        order = np.argsort(buckets, kind="stable")
        offsets = run_offsets(buckets[order])
        blocks = pa.array(
            _pack_blocks(records.take(order, axis=1), offsets), pa.binary()
        )
        return pa.record_batch(
            {"bucket": buckets[order[offsets[:-1]]].astype("i4"), "block": blocks}
        )

    def gather(
        self,
        blocks: DataFrame,
        reduce: Callable[[int, np.ndarray], pa.RecordBatch],
        schema: str,
        n_fields: int,
        bucket_ids: range | None = None,
        finish: Callable[[Batches], Batches] = iter,
    ) -> DataFrame:
        """Call ``reduce`` with the id and all records of each bucket, including empty buckets.

        Pass ``bucket_ids`` if ``blocks`` covers only a subset of the buckets. ``finish`` receives
        all of a task's results and converts them to rows of ``schema``.
        """
        spark = blocks.sparkSession
        bucket_ids = bucket_ids or range(1 << self.bits)
        cores = spark.sparkContext.defaultParallelism
        n_tasks = max(
            min(len(bucket_ids), 3 * cores), len(bucket_ids) // _BUCKETS_PER_TASK
        )

        # A block's salt (the "lane" column) and sort position are independent of arrival order, so
        # a retried task sends every record to the same partition as its first attempt.
        def shuffle_by_bucket(df: DataFrame, *salt_cols: str) -> DataFrame:
            partitioned = df.repartition(n_tasks, "bucket", *salt_cols).drop(*salt_cols)
            return partitioned.sortWithinPartitions("bucket", "block")

        for used_bits in range(self.first_bits, self.bits, self.fan_out_bits):
            salt = pmod(spark_partition_id(), lit(1 << self.bits - used_bits))
            split_buckets = self._relay(min(used_bits + self.fan_out_bits, self.bits))
            shuffled = shuffle_by_bucket(blocks.withColumn("lane", salt), "lane")
            blocks = map_batches(shuffled, split_buckets, BLOCK_SCHEMA)

        def reduce_buckets(batches: Batches) -> Batches:
            return finish(starmap(reduce, _unpack_runs(batches, math.inf)))

        (empty_block,) = _pack_blocks(
            np.zeros((n_fields, 0), np.uint64), np.zeros(2, int)
        )
        all_buckets = spark.range(
            bucket_ids.start, bucket_ids.stop, numPartitions=-(-n_tasks // 1024)
        )
        blocks = blocks.union(
            all_buckets.select(col("id").cast("int"), lit(empty_block))
        )
        return map_batches(shuffle_by_bucket(blocks), reduce_buckets, schema)

    def _relay(self, bits: int) -> Callable[[Batches], Batches]:
        def split_buckets(batches: Batches) -> Batches:
            for _, records in _unpack_runs(batches, self.records_per_bucket):
                yield self.deal(records, bits)

        return split_buckets


def add_up(records: np.ndarray, n_keys: int) -> np.ndarray:
    """Group the records by their first ``n_keys`` fields and sum the remaining fields."""
    hashes, order = sort_hashes(hash_columns(records[:n_keys]))
    starts = run_offsets(hashes)[:-1]
    sums = np.empty((len(records), len(starts)), np.uint64)
    records[:n_keys].take(order.take(starts), axis=1, out=sums[:n_keys], mode="clip")
    for values, field_sums in zip(records[n_keys:], sums[n_keys:]):
        np.add.reduceat(values.take(order), starts, out=field_sums)
    return sums


def _pack_blocks(records: np.ndarray, offsets: np.ndarray) -> list[bytes]:
    """Serialize each range of records as a compressed block, splitting fields into byte planes."""
    widths = [
        max(1, -(-int(field.max(initial=0)).bit_length() // 8)) for field in records
    ]
    planes = [
        (field >> 8 * byte).astype(np.uint8)
        for field, width in zip(records, widths)
        for byte in range(width)
    ]
    compressor = zstandard.ZstdCompressor(level=1)
    blocks = []
    for start, stop in pairwise(offsets.tolist()):
        frame = compressor.compressobj(size=len(planes) * (stop - start))
        parts = [bytes([len(widths), *widths])]
        for plane in planes:
            parts += frame.compress(plane[start:stop]), frame.flush(
                zstandard.COMPRESSOBJ_FLUSH_BLOCK
            )
        blocks.append(b"".join([*parts, frame.flush()]))
    return blocks


def _unpack_block(block: bytes, decompressor: zstandard.ZstdDecompressor) -> np.ndarray:
    widths = list(block[1 : 1 + block[0]])
    payload = decompressor.decompress(block[1 + block[0] :])
    planes = np.frombuffer(payload, np.uint8).reshape(sum(widths), -1)
    padded = np.zeros((len(widths), planes.shape[1], 8), np.uint8)
    for field, (start, stop) in enumerate(
        pairwise(lengths_to_offsets(widths).tolist())
    ):
        for plane in range(start, stop):
            padded[field, :, plane - start] = planes[plane]
    return padded.view("<u8")[:, :, 0]


def _unpack_runs(
    batches: Iterable[pa.RecordBatch], chunk_size: float
) -> Iterator[tuple[int, np.ndarray]]:
    """Unpack each bucket's consecutive blocks, yielding about ``chunk_size`` records at a time."""
    decompressor = zstandard.ZstdDecompressor()
    rows = (
        row
        for batch in batches
        for row in zip(batch["bucket"].to_pylist(), batch["block"])
    )
    for bucket, run in groupby(rows, itemgetter(0)):
        parts, n_records = [], 0
        for _, block in run:
            if n_records >= chunk_size:
                yield bucket, np.hstack(parts)
                parts, n_records = [], 0
            parts.append(_unpack_block(block.as_py(), decompressor))
            n_records += parts[-1].shape[1]
        records, parts = np.hstack(parts), []
        yield bucket, records
