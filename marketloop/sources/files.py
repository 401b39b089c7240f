"""Lightweight metadata operations on any file system accessible to the Spark session."""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager
from datetime import datetime, timezone
from typing import NamedTuple
from urllib.parse import quote, unquote

from pyarrow import fs
from pyspark.sql import SparkSession


class FileStatus(NamedTuple):
    """A file's path, size in bytes and modification time in epoch milliseconds."""

    path: str
    size: int
    modified: int

    @property
    def name(self) -> str:
        """The base name of the file."""
        return self.path.rpartition("/")[2]


def _resolve_hadoop_path(spark: SparkSession, location: str):
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def unique_folder_path(parent: str, label: str) -> str:
    """Return a unique path under ``parent``, so that writes never overwrite an earlier run's output."""
    return f"{parent.rstrip('/')}/{label}-{datetime.now(timezone.utc):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:12]}"


def escape_glob(location: str) -> str:
    """Escape glob metacharacters, such as brackets and asterisks, so that the path matches literally."""
    return re.sub(r"[\\\[\]{}*?]", r"\\\g<0>", location)


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or folder exists."""
    filesystem, path = _resolve_hadoop_path(spark, location)
    return filesystem.exists(path)


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return the absolute path, including the file system scheme."""
    filesystem, path = _resolve_hadoop_path(spark, location)
    return filesystem.makeQualified(path).toString()


def uri(spark: SparkSession, location: str) -> str:
    """Convert a qualified path to a percent-encoded URI, as Spark reports it in ``_metadata.file_path``."""
    return _resolve_hadoop_path(spark, location)[1].toUri().toString()


def resolve_arrow_path(spark: SparkSession, location: str) -> tuple[fs.FileSystem, str]:
    """Resolve a location to an Arrow file system and path, which Python workers can use without the JVM."""
    scheme, _, path = qualify_path(spark, location).partition(":")
    if scheme == "file":
        return fs.LocalFileSystem(), path
    return fs.FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}:{quote(path, safe='/:@')}"
    )


def size(spark: SparkSession, file_uri: str) -> int:
    """Return a file's size in bytes."""
    filesystem, path = _resolve_hadoop_path(spark, unquote(file_uri))
    return filesystem.getFileStatus(path).getLen()


def matching(spark: SparkSession, pattern: str) -> list[str]:
    """Return the paths that match a glob pattern, sorted by name."""
    filesystem, path = _resolve_hadoop_path(spark, pattern)
    return [status.getPath().toString() for status in filesystem.globStatus(path) or []]


def list_files(spark: SparkSession, pattern: str) -> list[FileStatus]:
    """List the files that match a glob pattern, sorted by name."""
    filesystem, path = _resolve_hadoop_path(spark, pattern)
    statuses = (
        status for status in filesystem.globStatus(path) or [] if status.isFile()
    )
    return [
        FileStatus(
            status.getPath().toString(), status.getLen(), status.getModificationTime()
        )
        for status in statuses
    ]


def find_last_match(spark: SparkSession, pattern: str) -> str | None:
    """Return the matching path that sorts last by name, or None if nothing matches."""
    filesystem, path = _resolve_hadoop_path(spark, pattern)
    statuses = filesystem.globStatus(path)
    return statuses[-1].getPath().toString() if statuses else None


def first_line(spark: SparkSession, location: str) -> str:
    """Read the first line of a UTF-8 file, including its line ending."""
    filesystem, path = _resolve_hadoop_path(spark, location)
    with closing(
        getattr(spark._jvm, "java.util.Scanner")(filesystem.open(path), "UTF-8")
    ) as scanner:
        line = scanner.findWithinHorizon(r"[^\r\n]*(\r\n|\r|\n)?", 0)
        if error := scanner.ioException():
            raise OSError(f"Cannot read {location}: {error.getMessage()}")
        return line or ""


def write_line_atomically(spark: SparkSession, location: str, line: str) -> None:
    """Atomically create a one-line file. Raise ``FileExistsError`` if it already exists."""
    filesystem, path = _resolve_hadoop_path(spark, location)
    temp_path = path.suffix(f".{uuid.uuid4().hex}.draft")
    with closing(filesystem.create(temp_path, False)) as stream:
        stream.write(line.encode())
    if filesystem.exists(path) or not filesystem.rename(temp_path, path):
        raise FileExistsError(f"{location} was published by another writer")


def ensure_folder(spark: SparkSession, location: str) -> None:
    """Create a folder if it does not exist."""
    filesystem, path = _resolve_hadoop_path(spark, location)
    filesystem.mkdirs(path)


def create_session_folder(spark: SparkSession, parent: str, label: str) -> str:
    """Create a unique folder under ``parent`` that is deleted when the application exits."""
    folder = unique_folder_path(parent, label)
    filesystem, path = _resolve_hadoop_path(spark, folder)
    filesystem.mkdirs(path)
    filesystem.deleteOnExit(path)
    return folder


@contextmanager
def temporary_folder(spark: SparkSession, parent: str, label: str) -> Iterator[str]:
    """Yield a unique folder path under ``parent`` and delete the folder when the context exits."""
    folder = unique_folder_path(parent, label)
    try:
        yield folder
    finally:
        delete_path(spark, folder)


def delete_path(spark: SparkSession, location: str) -> None:
    """Recursively delete a file or folder. Use only on paths created by this process."""
    filesystem, path = _resolve_hadoop_path(spark, location)
    filesystem.delete(path, True)
