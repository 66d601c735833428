"""Helpers for running NumPy and Arrow steps in Spark tasks, on slices of bounded size."""

import ctypes
import io
import threading
import uuid
import zipfile
from collections.abc import Callable, Iterator
from contextlib import suppress
from functools import wraps
from itertools import pairwise
from pathlib import Path
from urllib.parse import quote
from weakref import WeakSet

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, col, lit

from postflow import filesystem
from postflow.session import get_unset_defaults
from postflow.workspace import get_shared_folder

# A step's intermediate arrays for this much text take tens of megabytes.
SLICE_BYTES = 2 << 20
# With Spark's default of 64 MB, each task holds several off-heap buffers of that size.
ARROW_SETTINGS = {"spark.sql.execution.arrow.maxBytesPerBatch": "4m"}

Batches = Iterator[pa.RecordBatch]

_prepared_contexts = WeakSet()
_prepare_lock = threading.Lock()


def prepare_workers(spark: SparkSession) -> None:
    """Ship this package to the executors, and use small Arrow batches unless already configured."""
    for key, value in get_unset_defaults(spark, ARROW_SETTINGS).items():
        spark.conf.set(key, value)
    _ship_package(spark)


def _ship_package(spark: SparkSession) -> None:
    """Ship this package to the executors once per application, so it need not be installed."""
    with _prepare_lock:
        if spark.sparkContext in _prepared_contexts:
            return
        package_dir = Path(__file__).resolve().parents[1]
        zip_buffer = io.BytesIO()
        with zipfile.ZipFile(zip_buffer, "w", zipfile.ZIP_DEFLATED) as archive:
            for module in package_dir.rglob("*.py"):
                archive.writestr(
                    str(module.relative_to(package_dir.parent)), module.read_bytes()
                )
        path = f"{get_shared_folder(spark)}/postflow/code-{uuid.uuid4().hex}.zip"
        filesystem.write_bytes(spark, path, zip_buffer.getvalue())
        spark.sparkContext.addPyFile(
            quote(filesystem.qualify_path(spark, path), safe=":/@")
        )
        _prepared_contexts.add(spark.sparkContext)


def map_batches(
    rows: DataFrame, step: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Apply ``mapInArrow`` with a step that depends on this package."""
    prepare_workers(rows.sparkSession)
    return rows.mapInArrow(_returning_memory(step), schema)


def make_arrow_udf(
    spark: SparkSession, step: Callable, result_type: str
) -> Callable[..., Column]:
    """Create an ``arrow_udf`` from an iterator-to-iterator step that depends on this package."""
    prepare_workers(spark)
    return arrow_udf(_returning_memory(step), result_type)


def _returning_memory(
    step: Callable[[Iterator], Iterator],
) -> Callable[[Iterator], Iterator]:
    """Wrap ``step`` to free unused memory, as reused workers would otherwise stay at peak usage."""

    @wraps(step)
    def wrapper(inputs: Iterator) -> Iterator:
        yield from step(inputs)
        pa.default_memory_pool().release_unused()
        with suppress(AttributeError):
            ctypes.CDLL(None).malloc_trim(0)

    return wrapper


def text_bytes(column: str = "text") -> Column:
    """Cast a text column to UTF-8 bytes, keeping its name. Nulls become empty bytes."""
    return coalesce(col(column), lit("")).cast("binary").alias(column)


def text_slices(
    texts: pa.Array, max_bytes: int = SLICE_BYTES
) -> Iterator[tuple[slice, list[bytes]]]:
    """Yield chunks of whole texts, about ``max_bytes`` each, with their slices of ``texts``."""
    end_offsets = np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64)
    n_bytes = end_offsets.max(initial=0)
    split_points = np.linspace(
        0, n_bytes, max(round(n_bytes / max_bytes), 1), endpoint=False
    )
    for start, stop in pairwise(
        sorted({*end_offsets.searchsorted(split_points).tolist(), len(texts)})
    ):
        yield slice(start, stop), texts[start:stop].to_pylist()


def map_texts(
    spark: SparkSession,
    compute: Callable[[list[bytes]], pa.Array],
    result_type: str,
    max_bytes: int = SLICE_BYTES,
) -> Column:
    """Apply ``compute`` to the ``text`` column, one slice of texts at a time."""

    def evaluate(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for _, texts in text_slices(batch, max_bytes):
                yield compute(texts)

    return make_arrow_udf(spark, evaluate, result_type)(text_bytes())


def unique_column_name(rows: DataFrame, name: str) -> str:
    """Append underscores to ``name`` until it no longer collides with an existing column."""
    existing_names = {column.lower() for column in rows.columns}
    while name.lower() in existing_names:
        name += "_"
    return name


def with_struct_fields(rows: DataFrame, struct_col: Column) -> DataFrame:
    """Add the fields of a struct as columns, replacing any columns with the same names."""
    temp_col = unique_column_name(rows, "result")
    with_struct_df = rows.withColumn(temp_col, struct_col)
    field_names = with_struct_df.schema[temp_col].dataType.names
    return with_struct_df.drop(*field_names).select("*", f"{temp_col}.*").drop(temp_col)
