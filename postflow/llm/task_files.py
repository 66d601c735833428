"""Retry-safe file writes from within Spark tasks."""

import posixpath
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyarrow import fs

LOCAL_FILE_SCHEME = "file:"


@contextmanager
def whole_file(uri: str) -> Iterator[pa.NativeFile]:
    """Yield a stream to a temporary file, and move it to the fully qualified ``uri`` on success.

    Spark's readers skip the temporary file name, so a failed attempt exposes no partial output.
    """
    if uri.startswith(LOCAL_FILE_SCHEME):
        filesystem = fs.LocalFileSystem()
        path = uri.removeprefix(LOCAL_FILE_SCHEME)
    else:
        filesystem, path = fs.FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))
    parent_dir = posixpath.dirname(path)
    filesystem.create_dir(parent_dir)
    temp_path = f"{parent_dir}/_draft-{uuid.uuid4().hex}"
    with filesystem.open_output_stream(temp_path, compression=None) as file:
        yield file
    filesystem.move(temp_path, path)
