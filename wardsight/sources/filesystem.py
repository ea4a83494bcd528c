"""File utilities built on the Hadoop FileSystem API, for any storage that Spark supports."""

import re
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from itertools import count
from typing import NamedTuple

from pyspark.sql import SparkSession


class FileEntry(NamedTuple):
    """A file or folder in a directory listing."""

    path: str
    is_folder: bool
    modified_at: datetime


def join(folder: str, *names: str) -> str:
    """Append the path segments ``names`` to ``folder``."""
    return "/".join([str(folder).rstrip("/"), *names])


def generate_unique_path(folder: str, prefix: str) -> str:
    """Return a path under ``folder`` whose name is ``prefix`` followed by a random UUID."""
    return join(folder, f"{prefix}-{uuid.uuid4().hex}")


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(str(path))
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the absolute form of ``path``, including its scheme, as reported by Spark's file sources."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Check whether a file or folder exists at ``path``."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def literal_pattern(path: str) -> str:
    """Escape glob metacharacters so that the resulting pattern matches only ``path``."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", str(path))


def find(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """Return the sorted paths under ``folder`` that match a glob pattern."""
    fs, glob_path = _get_fs_and_path(spark, join(literal_pattern(folder), pattern))
    return sorted(
        status.getPath().toString() for status in fs.globStatus(glob_path) or ()
    )


def list_hidden_entries(spark: SparkSession, root: str) -> Iterator[FileEntry]:
    """Yield all files and folders under ``root`` whose names start with '_' or '.', which Spark's file sources skip."""
    fs, _ = _get_fs_and_path(spark, root)
    for depth in count():
        _, depth_glob = _get_fs_and_path(
            spark, join(literal_pattern(root), *["*"] * depth)
        )
        if not fs.globStatus(depth_glob):
            return
        for status in fs.globStatus(depth_glob.suffix("/[_.]*")) or ():
            modified_at = datetime.fromtimestamp(
                status.getModificationTime() / 1000, UTC
            )
            yield FileEntry(
                status.getPath().toString(), status.isDirectory(), modified_at
            )


def size(spark: SparkSession, path: str) -> int:
    """Return the total size in bytes of the file or folder at ``path``."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def create(spark: SparkSession, path: str, content: bytes = b"") -> None:
    """Create a small file, failing if it already exists."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(content)
    finally:
        stream.close()


def read(spark: SparkSession, path: str) -> bytes:
    """Read the contents of a small file into memory."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes())
    finally:
        stream.close()


class ManagedDirectory:
    """A new directory created and owned by this object. The library never deletes any other directory."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path
        self._system, self._location = _get_fs_and_path(spark, self.path)
        if self._system.exists(self._location):
            raise FileExistsError(self.path)
        self._system.mkdirs(self._location)

    def remove(self) -> None:
        """Recursively delete the directory and its contents."""
        self._system.delete(self._location, True)
