"""File system utilities built on the Hadoop FileSystem API to support any cluster storage."""

from __future__ import annotations

import re
import uuid
from contextlib import closing

from pyspark.sql import SparkSession

_FINISHED_MARKER = "_FINISHED"


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def join(folder: str, *names: str) -> str:
    return "/".join([folder.rstrip("/"), *names])


def escape_glob(path: str) -> str:
    """Escape glob metacharacters, since Spark readers treat every path as a glob pattern."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def exists(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def to_local_path(spark: SparkSession, path: str) -> str | None:
    """Return the local file system path, or ``None`` if ``path`` is on remote storage."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    uri = file_system.makeQualified(hadoop_path).toUri()
    return uri.getPath() if uri.getScheme() == "file" else None


def find(
    spark: SparkSession, folder: str, pattern: str, folders_only: bool = False
) -> list[str]:
    """Return the sorted paths, relative to ``folder``, that match a glob pattern."""
    file_system, hadoop_pattern = _resolve_hadoop_path(
        spark, join(escape_glob(folder), pattern)
    )
    depth = pattern.count("/") + 1
    return sorted(
        "/".join(status.getPath().toString().split("/")[-depth:])
        for status in file_system.globStatus(hadoop_pattern) or []
        if not folders_only or status.isDirectory()
    )


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file, overwriting any existing file."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    with closing(file_system.create(hadoop_path, True)) as stream:
        stream.write(text.encode())


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small text file into driver memory."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    with closing(file_system.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def mark_finished(spark: SparkSession, folder: str) -> None:
    """Write a folder's commit marker. Unlike ``_SUCCESS``, it is independent of committer settings."""
    file_system, marker = _resolve_hadoop_path(spark, join(folder, _FINISHED_MARKER))
    file_system.create(marker, True).close()


def is_committed(spark: SparkSession, folder: str) -> bool:
    return exists(spark, join(folder, _FINISHED_MARKER))


def list_committed_folders(spark: SparkSession, parent: str, pattern: str) -> list[str]:
    """Return the names of the committed folders in ``parent`` that match a glob pattern."""
    markers = find(spark, parent, join(pattern, _FINISHED_MARKER))
    return [marker.rpartition("/")[0] for marker in markers]


class TemporaryFolder:
    """A uniquely named temporary folder in ``parent`` that is deleted when the application exits."""

    def __init__(self, spark: SparkSession, parent: str, purpose: str) -> None:
        self.path = join(parent, f"watchmill-{purpose}-{uuid.uuid4().hex}")
        self._file_system, self._hadoop_path = _resolve_hadoop_path(spark, self.path)
        self._file_system.mkdirs(self._hadoop_path)
        self._file_system.deleteOnExit(self._hadoop_path)

    def remove(self) -> None:
        """Delete the folder now instead of at application exit."""
        self._file_system.delete(self._hadoop_path, True)
        self._file_system.cancelDeleteOnExit(self._hadoop_path)
