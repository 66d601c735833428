"""Global row numbering, pagination and deterministic sampling over a total order."""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    concat,
    conv,
    get,
    lit,
    md5,
    monotonically_increasing_id,
    shiftright,
    spark_partition_id,
    substring,
)

from postflow.functions.literals import typed_literal
from postflow.session import get_shuffle_partitions
from postflow.workspace import materialize

# monotonically_increasing_id puts the row number in these low bits and the partition ID above them.
_ROW_BITS = 33


@dataclass(frozen=True)
class NumberedRows:
    """Rows with a ``position`` column that runs from 0 to ``count - 1``."""

    rows: DataFrame
    count: int


def number_rows(rows: DataFrame, order: Sequence[str]) -> NumberedRows:
    """Number rows in ascending order with nulls last, without shuffling to a single partition.

    Each range partition is sorted and numbered locally, then offset by the total size of the
    preceding partitions. Ties are spread across ranges by input partition ID. The sorted rows are
    materialized because the range boundaries are sampled and would change on recomputation.
    """
    sort_cols = [asc_nulls_last(column) for column in order]
    sorted_rows = materialize(
        rows.withColumn("_read_by", spark_partition_id())
        .repartitionByRange(*sort_cols, "_read_by")
        .sortWithinPartitions(*sort_cols)
        .select(monotonically_increasing_id().alias("_slot"), *rows.columns),
        "numbered-rows",
    )
    partition_id = shiftright("_slot", _ROW_BITS).cast("int")
    size_by_partition = dict(sorted_rows.groupBy(partition_id).count().collect())
    sizes = [
        size_by_partition.get(i, 0)
        for i in range(max(size_by_partition, default=0) + 1)
    ]
    offsets = typed_literal(list(accumulate(sizes, initial=0)), "array<bigint>")
    position = get(offsets, partition_id) + col("_slot").bitwiseAND(
        (1 << _ROW_BITS) - 1
    )
    return NumberedRows(
        sorted_rows.select(position.alias("position"), *rows.columns), sum(sizes)
    )


def paginate(
    rows: DataFrame, order: Sequence[str], offset: int, limit: int
) -> DataFrame:
    """Return the rows at positions ``offset`` to ``offset + limit - 1``, with their ``position``.

    ``OFFSET`` would make every task hold ``offset + limit`` rows. Instead, a histogram of the first
    sort column (one bucket per task) locates the page, and only the overlapping buckets are sorted.
    """
    if offset < 0 or limit < 0:
        raise ValueError("offset and limit must not be negative")
    sort_key = col(order[0])
    histogram = (
        rows.groupBy(sort_key)
        .agg(F.count("*").alias("_n_rows"))
        .repartitionByRange(
            get_shuffle_partitions(rows.sparkSession), sort_key.asc_nulls_last()
        )
        .groupBy(spark_partition_id(), sort_key.isNull())
        .agg(F.min(sort_key).alias("low"), F.sum("_n_rows").alias("size"))
    )
    buckets = sorted(histogram.collect())
    n_skipped = 0
    lower_filter = lit(True)
    upper_filter = lit(True)
    for bucket, start in zip(
        buckets, accumulate((bucket.size for bucket in buckets), initial=0)
    ):
        only_nulls = bucket.low is None
        if start <= offset:
            n_skipped = start
            lower_filter = (
                sort_key.isNull()
                if only_nulls
                else sort_key.isNull() | (sort_key >= bucket.low)
            )
        elif start >= offset + limit:
            upper_filter = sort_key.isNotNull() if only_nulls else sort_key < bucket.low
            break
    candidates = number_rows(rows.where(lower_filter & upper_filter), order).rows
    numbered = candidates.withColumn("position", col("position") + n_skipped)
    return numbered.where(col("position").between(offset, offset + limit - 1))


def resample(numbered: NumberedRows, sample_size: int, seed: int) -> DataFrame:
    """Return a deterministic uniform sample of exactly ``sample_size`` rows, with replacement.

    Draw ``i`` selects the position given by the first fifteen hex digits of the MD5 of
    ``<seed>:<i>``, modulo the row count.
    """
    digest = md5(concat(lit(f"{seed}:"), col("id").cast("string")))
    hash_value = conv(substring(digest, 1, 15), 16, 10).cast("bigint")
    sampled_positions = numbered.rows.sparkSession.range(
        sample_size if numbered.count else 0
    ).select(col("id").alias("draw"), (hash_value % numbered.count).alias("position"))
    return sampled_positions.join(numbered.rows, "position").select(
        "draw", *numbered.rows.columns
    )
