"""Streaming file I/O for tasks, on storage shared by all executors."""

from __future__ import annotations

import posixpath
import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import SparkSession

from shelflake.sources.files import Folder


def require_empty_folder(spark: SparkSession, path: str) -> Folder:
    """Return the folder at `path`. Raises if it isn't empty, to avoid overwriting existing files."""
    folder = Folder(spark, path)
    if folder.exists("") and folder.names_in(""):
        raise FileExistsError(f"{path} isn't empty")
    return folder


def open_shared(uri: str) -> pa.NativeFile:
    filesystem, path = _resolve_filesystem(uri)
    return filesystem.open_input_file(path)


@contextmanager
def publishing(uri: str) -> Iterator[pa.NativeFile]:
    """Yield an output stream to a hidden temporary file, and rename the file to `uri` on success.

    A failed task leaves no partial file at `uri`, and a task that runs twice leaves a single output file.
    """
    filesystem, path = _resolve_filesystem(uri)
    parent_dir, filename = posixpath.split(path)
    filesystem.create_dir(parent_dir)
    temp_path = f"{parent_dir}/.{filename}.{uuid.uuid4().hex}.draft"
    with filesystem.open_output_stream(
        temp_path, compression=None, buffer_size=1 << 20
    ) as stream:
        yield stream
    filesystem.move(temp_path, path)


def _resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Hadoop-style URI to a PyArrow filesystem and path."""
    if uri.startswith("file:"):
        return fs.LocalFileSystem(), re.sub("^file:/+", "/", uri)
    return fs.FileSystem.from_uri(re.sub("^s3a:", "s3:", uri))
