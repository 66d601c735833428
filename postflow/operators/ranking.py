"""Top-k rows per group and deduplication to the latest row per key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc

from postflow.schema import ENVELOPE_COLUMNS


def top_k(
    rows: DataFrame,
    group_cols: Sequence[str],
    order: Sequence[Column | str],
    k: int,
    rank_col: str = "rank",
) -> DataFrame:
    """Return the first ``k`` rows of each group, numbered from 1 in ``rank_col``.

    Spark also applies the limit before the shuffle (a partial ``WindowGroupLimit``, for ``k`` up
    to ``spark.sql.optimizer.windowGroupLimitThreshold``). Each input task therefore shuffles at
    most ``k`` rows per group, regardless of group size.
    """
    row_number = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order))
    return rows.withColumn(rank_col, row_number).where(col(rank_col) <= k)


def latest_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str] = ENVELOPE_COLUMNS
) -> DataFrame:
    """Return the latest row for each key by the ``order`` columns, with nulls sorting lowest.

    Even a heavily skewed key shuffles only one row per input task; see :func:`top_k`.
    """
    return top_k(rows, keys, [desc(column) for column in order], 1, "_recency").drop(
        "_recency"
    )
