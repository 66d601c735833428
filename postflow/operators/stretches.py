"""Ordered window functions (lag, running aggregates) for skewed keys too large for one task."""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from itertools import groupby

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    explode,
    get,
    greatest,
    lag,
    least,
    lit,
    unix_micros,
    when,
    xxhash64,
    zeroifnull,
)

from postflow.functions.literals import typed_literal
from postflow.schema import RECORD_KEY
from postflow.session import hot_key_rows, get_shuffle_partitions

# Ranges are sized so that each shuffle partition gets several. MAX_RANGES bounds the sample size,
# the number of boundaries and the broadcast size.
RANGES_PER_PARTITION = 8
MAX_RANGES = 16_384
# Oversample and use every eighth sampled row as a boundary, for more even range sizes.
SAMPLES_PER_RANGE = 8

_RANGE_COL = "_stretch"


@dataclass(frozen=True)
class RunningAggregate:
    """A running aggregate of ``value``; ``combine`` merges the partial results of two ranges."""

    value: Column
    aggregate: Callable[[Column | str], Column]
    combine: Callable[[Column, Column], Column]


def running_sum(value: Column) -> RunningAggregate:
    """Define a running sum. ``value`` must not be null."""
    return RunningAggregate(
        value, F.sum, lambda acc, partial: zeroifnull(acc) + partial
    )


def running_max(value: Column) -> RunningAggregate:
    """Define a running maximum that ignores nulls."""
    return RunningAggregate(value, F.max, greatest)


def running_min(value: Column) -> RunningAggregate:
    """Define a running minimum that ignores nulls."""
    return RunningAggregate(value, F.min, least)


def event_order() -> list[Column]:
    """Return the event sort order as the integer columns that :class:`Stretches` requires."""
    return [unix_micros("ingested_at"), *map(col, RECORD_KEY)]


@dataclass(frozen=True)
class Stretches:
    """A window partitioning that splits each hot key's ordered rows into ranges for separate tasks.

    A window partitioned by key alone sends all of a key's rows to one task. Here, windows are
    partitioned by key and range, and state is carried across range boundaries (``cuts``), so the
    results are exact for any boundaries. Without hot keys, ordinary per-key windows are used.

    The ``order`` columns must be integers. Neither they nor the key may be null.
    """

    key: str
    order: Sequence[Column]
    cuts: Sequence[tuple[int, ...]] = ()

    @classmethod
    def find(cls, rows: DataFrame, key: str, order: Sequence[Column]) -> "Stretches":
        """Choose range boundaries from a bounded sample, reading only the key and order columns.

        ``rows`` may be the input before deduplication.
        """
        spark = rows.sparkSession
        unsplit = cls(key, order)
        n_rows = rows.count()
        if n_rows <= hot_key_rows(spark):
            return unsplit
        n_tasks = min(
            math.ceil(n_rows / hot_key_rows(spark)), get_shuffle_partitions(spark)
        )
        sample_size = (
            min(n_tasks * RANGES_PER_PARTITION, MAX_RANGES) * SAMPLES_PER_RANGE
        )
        sort_keys = rows.select(unsplit._place().alias("place")).sample(
            min(sample_size / n_rows, 1.0), seed=1
        )
        sample = sorted(tuple(row.place) for row in sort_keys.collect())
        boundaries: set[tuple[int, ...]] = set()
        for _, key_samples in groupby(sample, key=lambda sort_key: sort_key[0]):
            boundaries.update(
                list(key_samples)[SAMPLES_PER_RANGE - 1 :: SAMPLES_PER_RANGE]
            )
        return cls(key, order, sorted(boundaries))

    def apart(
        self, rows: DataFrame, transform: Callable[[DataFrame, "Stretches"], DataFrame]
    ) -> DataFrame:
        """Apply a per-key transformation to hot and regular keys separately, and union the results.

        Regular keys are repartitioned by key first. All of the transformation's aggregations and
        windows then reuse that shuffle, so only the hot keys are shuffled at each step.
        """
        unsplit = replace(self, cuts=())
        if not self.cuts:
            return transform(rows.repartition(self.key), unsplit)
        regular_result = transform(
            rows.where(~self._is_hot()).repartition(self.key), unsplit
        )
        return regular_result.unionByName(
            transform(rows.where(self._is_hot()), self).drop(_RANGE_COL)
        )

    def with_previous(self, rows: DataFrame, **values: Column) -> DataFrame:
        """Add a lag column for each value, which is null in each key's first row.

        ``order`` must be unique within a key, and ``rows`` must still contain every sampled row.
        Boundary rows are replicated into the next range so that its first row can look them up.
        """
        lag_cols = {
            name: lag(value).over(self._window()) for name, value in values.items()
        }
        if not self.cuts:
            return rows.withColumns(lag_cols)
        is_boundary = get(self._cut_points(), col(_RANGE_COL)) == self._place()
        range_offsets = when(is_boundary, lit([0, 1])).otherwise(lit([0]))
        return (
            self._with_stretch(rows)
            .withColumn("_handed_over", explode(range_offsets))
            .withColumn(_RANGE_COL, col(_RANGE_COL) + col("_handed_over"))
            .withColumns(lag_cols)
            .where(col("_handed_over") == 0)
            .drop("_handed_over")
        )

    def with_running(
        self,
        rows: DataFrame,
        carry_from: DataFrame | None = None,
        **aggs: RunningAggregate,
    ) -> DataFrame:
        """Add running aggregates over each key's rows, up to and including the current row.

        The aggregates of the preceding ranges are broadcast, at most two rows per boundary. They
        are computed from ``rows``, or from ``carry_from`` if a cheaper input has the same totals.
        """
        running_window = self._window().rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        local_aggs = {
            name: agg.aggregate(agg.value).over(running_window)
            for name, agg in aggs.items()
        }
        if not self.cuts:
            return rows.withColumns(local_aggs)

        rows = self._with_stretch(rows)
        carry_aggs = {f"_before_{name}": agg for name, agg in aggs.items()}
        key_window = Window.partitionBy(self.key).orderBy(_RANGE_COL)
        preceding_window = key_window.rowsBetween(Window.unboundedPreceding, -1)
        carry_totals = (
            self._with_stretch(carry_from or rows)
            .where(self._is_hot())
            .groupBy(self.key, _RANGE_COL)
            .agg(
                *(
                    agg.aggregate(agg.value).alias(name)
                    for name, agg in carry_aggs.items()
                )
            )
            .withColumns(
                {
                    name: carry_aggs[name].aggregate(name).over(preceding_window)
                    for name in carry_aggs
                }
            )
        )
        combined = {
            name: agg.combine(col(f"_before_{name}"), local_aggs[name])
            for name, agg in aggs.items()
        }
        joined = rows.join(broadcast(carry_totals), [self.key, _RANGE_COL], "left")
        return joined.withColumns(combined).drop(*carry_aggs)

    def _place(self) -> Column:
        """Build a row's global sort key: a 96-bit hash of its key, then its order columns."""
        parts = (xxhash64(self.key), F.hash(self.key), *self.order)
        return array(*(part.cast("bigint") for part in parts))

    def _cut_points(self) -> Column:
        return typed_literal(self.cuts, "array<array<bigint>>")

    def _is_hot(self) -> Column:
        return xxhash64(self.key).isin({boundary[0] for boundary in self.cuts})

    def _window(self) -> WindowSpec:
        partition_cols = [self.key, _RANGE_COL] if self.cuts else [self.key]
        return Window.partitionBy(*partition_cols).orderBy(*self.order)

    def _with_stretch(self, rows: DataFrame) -> DataFrame:
        """Add each row's range ID: the number of boundaries before it, found by binary search.

        The column is retained so that a subsequent window can reuse the first one's shuffle.
        """
        if _RANGE_COL in rows.columns:
            return rows

        def advance_search(index: Column, step: Column) -> Column:
            is_past_boundary = get(self._cut_points(), index + step - 1) < col("_place")
            return when(is_past_boundary, index + step).otherwise(index)

        steps = [1 << bit for bit in reversed(range(len(self.cuts).bit_length()))]
        range_id = F.aggregate(lit(steps), lit(0), advance_search)
        # explode forces the sort key to be evaluated once per row, not once per search step.
        with_sort_key = rows.withColumn("_place", explode(array(self._place())))
        return with_sort_key.withColumn(_RANGE_COL, range_id).drop("_place")
