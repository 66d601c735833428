"""Read and write directories of JSON documents, stored one per file or many per bundle.

In a bundle, each document is preceded by an ASCII record separator and a header line with its key
and modification time. Spark holds the full file listing in memory and opens every file, so stores
with more than a few million documents should use bundles. Bundles avoid the small files problem and
are splittable across tasks like any text file.
"""

from typing import Literal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    base64,
    coalesce,
    col,
    concat,
    from_json,
    lit,
    octet_length,
    regexp_replace,
    replace,
    struct,
    substr,
    substring_index,
    timestamp_micros,
    to_json,
    unbase64,
    unix_micros,
    url_decode,
    when,
)

from postflow import filesystem

Layout = Literal["files", "bundles"]

# Spark scans skip hidden files, so these are read on the driver, up to this total size.
MAX_HIDDEN_BYTES = 64 << 20

_RECORD_SEPARATOR = "\x1e"
_HEADER_SCHEMA = "object_key string, modified_micros bigint, base64 boolean"
_SUCCESS_MARKER = "/_SUCCESS"


def read_documents(
    spark: SparkSession, directory: str, layout: Layout = "files"
) -> DataFrame:
    """Recursively read documents as ``DOCUMENT_SCHEMA`` rows, preserving their exact text.

    In the ``files`` layout, every file is one document, including hidden and empty files, and its
    ``object_key`` is its path relative to ``directory``. Only ``_SUCCESS`` markers are excluded.
    """
    if layout not in ("files", "bundles"):
        raise ValueError(f"the layout must be 'files' or 'bundles', not {layout!r}")
    return (
        _read_files(spark, directory)
        if layout == "files"
        else _read_bundles(spark, directory)
    )


def write_bundles(documents: DataFrame, directory: str) -> None:
    """Write ``DOCUMENT_SCHEMA`` rows to bundles in a new directory, one bundle per task."""
    # Valid JSON cannot contain the separator, so only malformed documents need Base64 encoding.
    needs_base64 = col("body").contains(_RECORD_SEPARATOR)
    modified_micros = unix_micros("modified_at").alias("modified_micros")
    header = to_json(
        struct("object_key", modified_micros, needs_base64.alias("base64"))
    )
    body = when(needs_base64, base64(col("body").cast("binary"))).otherwise(col("body"))
    record = concat(lit(_RECORD_SEPARATOR), header, lit("\n"), coalesce(body, lit("")))
    documents.select(record).write.text(directory)


def _read_bundles(spark: SparkSession, directory: str) -> DataFrame:
    records = spark.read.text(
        directory, lineSep=_RECORD_SEPARATOR, recursiveFileLookup=True
    )
    header_line = substring_index("value", "\n", 1)
    header = col("header")
    start = octet_length(header_line) + 2
    # Exclude the trailing newline that the writer appends to each record.
    raw_body = substr(col("value").cast("binary"), start, octet_length("value") - start)
    body = when(header["base64"], unbase64(raw_body)).when(~header["base64"], raw_body)
    return (
        records.where(col("value") != "")
        .withColumn(
            "header", from_json(header_line, _HEADER_SCHEMA, {"mode": "FAILFAST"})
        )
        .select(
            header["object_key"].alias("object_key"),
            timestamp_micros(header["modified_micros"]).alias("modified_at"),
            body.cast("string").alias("body"),
        )
    )


def _read_files(spark: SparkSession, directory: str) -> DataFrame:
    root = filesystem.qualify_path(spark, directory)
    files = spark.read.format("binaryFile").load(root, recursiveFileLookup=True)
    key = _relative_path(root, "_metadata.file_path").alias("object_key")
    documents = files.select(
        key, col("modificationTime").alias("modified_at"), "content"
    )

    hidden_paths = {
        p
        for p in filesystem.list_hidden_files(spark, root)
        if not p.endswith(_SUCCESS_MARKER)
    }
    if (
        sum(filesystem.file_size(spark, path) for path in hidden_paths)
        > MAX_HIDDEN_BYTES
    ):
        raise ValueError(
            f"{directory} holds too much under names that begin with '_' or '.'"
        )
    contents = {
        path[len(root) + 1 :]: filesystem.read_bytes(spark, path)
        for path in hidden_paths
    }

    # Spark lists empty files but returns no rows for them.
    paths = spark.createDataFrame(files.inputFiles(), "string")
    empty_files = paths.select(_relative_path(root, "value")).subtract(
        documents.select("object_key")
    )
    contents |= {object_key: b"" for (object_key,) in empty_files.toLocalIterator()}

    skipped_files = [
        (object_key, filesystem.modified_at(spark, f"{root}/{object_key}"), content)
        for object_key, content in contents.items()
    ]
    if skipped_files:
        # Avoid duplicates: Spark does read some hidden paths, such as names containing '='.
        visible_files = documents.where(~col("object_key").rlike("(^|/)[_.]"))
        documents = visible_files.union(
            spark.createDataFrame(skipped_files, documents.schema)
        )
    return documents.select(
        "object_key", "modified_at", col("content").cast("string").alias("body")
    )


def _relative_path(root: str, url_column: str) -> Column:
    """Convert the file URL in ``url_column`` to a decoded path relative to ``root``."""
    depth = len([part for part in root.split("/") if part])
    encoded_path = regexp_replace(url_column, f"^([^/]+/+){{{depth}}}", "")
    return url_decode(replace(encoded_path, lit("+"), lit("%2B")))
