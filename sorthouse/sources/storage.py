"""File operations on any file system accessible to the Spark session."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession


def join_path(base_dir: str, *parts: str) -> str:
    """Append path components to a directory path or URI."""
    return "/".join([base_dir.rstrip("/"), *parts])


class Storage:
    """A thin wrapper around the Hadoop file system operations used by the jobs."""

    def __init__(self, spark: SparkSession) -> None:
        sc = spark.sparkContext
        self._gateway = sc._gateway
        self._conf = sc._jsc.hadoopConfiguration()
        self._path = self._hadoop_class("Path")

    def _hadoop_class(self, name: str):
        return getattr(self._gateway.jvm, f"org.apache.hadoop.fs.{name}")

    def _locate(self, path: str):
        hadoop_path = self._path(path)
        return hadoop_path.getFileSystem(self._conf), hadoop_path

    def exists(self, path: str) -> bool:
        fs, hadoop_path = self._locate(path)
        return fs.exists(hadoop_path)

    def is_file(self, path: str) -> bool:
        fs, hadoop_path = self._locate(path)
        return fs.getFileStatus(hadoop_path).isFile()

    def size(self, path: str) -> int:
        fs, hadoop_path = self._locate(path)
        return fs.getFileStatus(hadoop_path).getLen()

    def uri(self, path: str) -> str:
        """Return the fully qualified, percent-encoded URI of a path."""
        fs, hadoop_path = self._locate(path)
        return fs.makeQualified(hadoop_path).toUri().toASCIIString()

    def child_names(self, directory: str) -> list[str]:
        """Return the sorted entry names in a directory, or an empty list if it does not exist."""
        fs, hadoop_path = self._locate(directory)
        if not fs.exists(hadoop_path):
            return []
        return sorted(
            status.getPath().getName() for status in fs.listStatus(hadoop_path)
        )

    def write_bytes(self, path: str, content: bytes) -> None:
        """Write bytes to a new file, failing if it already exists."""
        fs, hadoop_path = self._locate(path)
        stream = fs.create(hadoop_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()

    def move_if_absent(self, source: str, target: str) -> bool:
        """Rename ``source`` to ``target`` unless the target exists. Return True if renamed."""
        fs, target_path = self._locate(target)
        if fs.exists(target_path):
            return False
        fs.mkdirs(target_path.getParent())
        # FileContext fails if the target exists; FileSystem.rename would move the source into it.
        file_context = self._hadoop_class("FileContext").getFileContext(
            fs.getUri(), self._conf
        )
        empty_options = self._gateway.new_array(self._hadoop_class("Options$Rename"), 0)
        try:
            file_context.rename(self._path(source), target_path, empty_options)
        except Py4JJavaError:
            if fs.exists(target_path):
                return False
            raise
        return True

    def remove(self, path: str) -> None:
        """Delete a file or directory recursively."""
        fs, hadoop_path = self._locate(path)
        fs.delete(hadoop_path, True)

    @contextmanager
    def staging(self, parent_dir: str) -> Iterator[str]:
        """Yield a unique staging path under ``parent_dir`` and delete it on exit.

        The path is hidden from Spark readers of the parent directory.
        """
        path = join_path(parent_dir, f".staging-{uuid.uuid4().hex}")
        try:
            yield path
        finally:
            self.remove(path)
