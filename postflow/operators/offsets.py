"""Offset ranges, lookups and filters for topic partitions."""

from collections.abc import Mapping
from functools import reduce
from itertools import pairwise
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, coalesce, col, expr, get, lit, pmod

from postflow.functions.literals import typed_literal
from postflow.schema import RECORD_KEY

# Offsets are held in driver memory, one entry per partition. Brokers do not support larger topics.
MAX_PARTITIONS = 200_000
# Maximum ranges pushed down to a scan. Beyond that, partitions at similar offsets share a range.
MAX_SCAN_BOUNDS = 16

_MAX_OFFSET = (1 << 63) - 1


def get_offset_ranges(records: DataFrame) -> dict[int, tuple[int, int]]:
    """Return the minimum and maximum offset of each partition in ``records``."""
    by_partition = records.groupBy("src_partition").agg(
        F.min("src_offset"), F.max("src_offset")
    )
    ranges = by_partition.orderBy("src_partition").head(MAX_PARTITIONS + 1)
    if len(ranges) > MAX_PARTITIONS:
        raise ValueError(f"the records come from more than {MAX_PARTITIONS} partitions")
    return {
        partition: (min_offset, max_offset)
        for partition, min_offset, max_offset in ranges
    }


def get_end_offsets(records: DataFrame) -> dict[int, int]:
    """Return the exclusive end offset (maximum offset + 1) of each partition in ``records``."""
    return {
        partition: last + 1
        for partition, (_, last) in get_offset_ranges(records).items()
    }


def lookup_partition_offset(offsets: Mapping[int, int]) -> Column:
    """Look up each row's ``src_partition`` in ``offsets``, returning null if it is absent.

    Spark map lookups are linear scans, so the entries are bucketed into an array-based hash table.
    """
    buckets: list[list[int]] = [[] for _ in range(len(offsets) + 1)]
    for partition in offsets:
        buckets[partition % len(buckets)].append(partition)
    bucket_offsets = [
        [offsets[partition] for partition in bucket] for bucket in buckets
    ]
    bucket_id = pmod("src_partition", len(buckets))
    candidates = get(typed_literal(buckets, "array<array<int>>"), bucket_id)
    index = array_position(candidates, col("src_partition")).cast("int") - 1
    return get(
        get(typed_literal(bucket_offsets, "array<array<bigint>>"), bucket_id), index
    )


def is_at_or_after_offsets(start_offsets: Mapping[int, int]) -> Column:
    """Match records at or after their partition's start offset, and all in unlisted partitions."""
    partition = col("src_partition")
    offset = col("src_offset")
    known_ids = sorted(start_offsets)
    if not known_ids:
        return lit(True)
    id_gaps = [
        (low + 1, high - 1) for low, high in pairwise(known_ids) if high > low + 1
    ]
    may_be_unknown = [partition < known_ids[0], partition > known_ids[-1]] + [
        partition.between(group[0][0], group[-1][1])
        for group in _group_nearby_entries(id_gaps)
    ]
    pushdown_filter = _build_pushdown_filter(
        {
            partition_id: (start, _MAX_OFFSET)
            for partition_id, start in start_offsets.items()
        }
    )
    exact_filter = offset >= coalesce(lookup_partition_offset(start_offsets), offset)
    return reduce(or_, may_be_unknown, pushdown_filter) & exact_filter


def exclude_stored_records(records: DataFrame, stored: DataFrame) -> DataFrame:
    """Return the records whose (partition, offset) key is not already in ``stored``.

    Only keys within the records' offset range in each partition are read, so the cost of the
    anti-join does not grow with the table. ``records`` is read twice.
    """
    ranges = get_offset_ranges(records)
    if not ranges:
        return records
    start_offsets = {partition: start for partition, (start, _) in ranges.items()}
    stored_in_range = stored.where(
        _build_pushdown_filter(ranges)
        & (col("src_offset") >= lookup_partition_offset(start_offsets))
    )
    existing_keys = stored_in_range.select(*RECORD_KEY).distinct()
    return records.join(existing_keys, list(RECORD_KEY), "left_anti").select(
        *records.columns
    )


def _build_pushdown_filter(ranges: Mapping[int, tuple[int, int]]) -> Column:
    """Build a pushdown predicate that matches a superset of the records in the offset ranges."""
    predicates = []
    for group in _group_nearby_entries(
        [(*bounds, partition) for partition, bounds in ranges.items()]
    ):
        min_offsets, max_offsets, partitions = zip(*group)
        in_range = col("src_offset").between(min(min_offsets), max(max_offsets))
        predicates.append(
            expr(f"src_partition IN ({', '.join(map(str, partitions))})") & in_range
        )
    return reduce(or_, predicates)


def _group_nearby_entries(
    entries: list[tuple[int, ...]],
) -> list[list[tuple[int, ...]]]:
    """Split entries into up to ``MAX_SCAN_BOUNDS`` groups at the largest first-element gaps."""
    entries = sorted(entries)
    split_points = sorted(
        range(1, len(entries)), key=lambda n: entries[n - 1][0] - entries[n][0]
    )
    boundaries = [0, *sorted(split_points[: MAX_SCAN_BOUNDS - 1]), len(entries)]
    return [entries[start:stop] for start, stop in pairwise(boundaries) if start < stop]
