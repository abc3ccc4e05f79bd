"""Path and small-file utilities for any Hadoop-compatible file system."""

from __future__ import annotations

import re
import uuid
from urllib.parse import quote

from pyarrow import fs
from pyspark.sql import SparkSession


def _resolve_hadoop_path(spark: SparkSession, location: str):
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in a directory, or an empty list if it does not exist."""
    filesystem, path = _resolve_hadoop_path(spark, folder)
    if not filesystem.exists(path):
        return []
    return sorted(status.getPath().getName() for status in filesystem.listStatus(path))


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or directory exists at `location`."""
    filesystem, path = _resolve_hadoop_path(spark, location)
    return filesystem.exists(path)


def make_folder(spark: SparkSession, folder: str) -> None:
    """Create a directory and its parents if they do not exist."""
    filesystem, path = _resolve_hadoop_path(spark, folder)
    filesystem.mkdirs(path)


def get_size_and_mtime(spark: SparkSession, location: str) -> tuple[int, int]:
    """Return a file's size and modification time, used together to detect whether it was replaced."""
    filesystem, path = _resolve_hadoop_path(spark, location)
    status = filesystem.getFileStatus(path)
    return status.getLen(), status.getModificationTime()


def is_folder(spark: SparkSession, location: str) -> bool:
    """Return whether `location` is a directory. The path must exist."""
    filesystem, path = _resolve_hadoop_path(spark, location)
    return filesystem.getFileStatus(path).isDirectory()


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return the fully qualified path, including the scheme, in the form Spark uses to report file paths."""
    filesystem, path = _resolve_hadoop_path(spark, location)
    return filesystem.makeQualified(path).toString()


def open_in_task(location: str) -> tuple[fs.FileSystem, str]:
    """Return the Arrow file system and path for a `qualify_path` result. Local or mounted files are memory-mapped."""
    if location.startswith("file:"):
        return fs.LocalFileSystem(use_mmap=True), location.removeprefix("file:")
    return fs.FileSystem.from_uri(
        quote(re.sub("^s3[an]:", "s3:", location), safe=":/@")
    )


def read_bytes(spark: SparkSession, location: str) -> bytes:
    """Read a small file into driver memory."""
    filesystem, path = _resolve_hadoop_path(spark, location)
    stream = filesystem.open(path)
    try:
        return bytes(stream.readAllBytes())
    finally:
        stream.close()


def move_new(spark: SparkSession, source: str, location: str) -> None:
    """Rename the file or directory `source` to `location`. Raise `FileExistsError` instead of overwriting."""
    filesystem, path = _resolve_hadoop_path(spark, location)
    filesystem.mkdirs(path.getParent())
    if filesystem.exists(path) or not filesystem.rename(
        _resolve_hadoop_path(spark, source)[1], path
    ):
        raise FileExistsError(f"{location} was written by another run")


def create_file_atomically(spark: SparkSession, location: str, content: bytes) -> None:
    """Create a file atomically by writing and renaming a temporary file. Never overwrites an existing file."""
    temp_location = f"{location}.{uuid.uuid4().hex}.draft"
    filesystem, path = _resolve_hadoop_path(spark, temp_location)
    stream = filesystem.create(path, False)
    try:
        stream.write(content)
    finally:
        stream.close()
    move_new(spark, temp_location, location)
