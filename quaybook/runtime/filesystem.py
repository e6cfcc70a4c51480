"""File operations that DataFrame writers lack, for any file system that Spark supports."""

from __future__ import annotations

from contextlib import closing

from pyspark.sql import SparkSession


class FileSystem:
    """Wrapper around the Hadoop file system for `root`."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._fs = self._path(root).getFileSystem(spark._jsc.hadoopConfiguration())

    def absolute(self, path: str) -> str:
        return self._fs.makeQualified(self._path(path)).toString()

    def exists(self, path: str) -> bool:
        return self._fs.exists(self._path(path))

    def size(self, path: str) -> int:
        """Return the size in bytes of a file, or of all files under a folder."""
        return self._fs.getContentSummary(self._path(path)).getLength()

    def subfolders(self, path: str) -> list[str]:
        """Return the sorted names of the immediate subfolders of `path`."""
        entries = self._fs.listStatus(self._path(path)) if self.exists(path) else []
        return sorted(
            entry.getPath().getName() for entry in entries if entry.isDirectory()
        )

    def read_text(self, path: str) -> str:
        with closing(self._fs.open(self._path(path))) as stream:
            return bytes(stream.readAllBytes()).decode()

    def write_text(self, path: str, text: str) -> None:
        """Write text to a new file, raising an error if it already exists."""
        with closing(self._fs.create(self._path(path), False)) as stream:
            stream.write(text.encode())

    def move(self, source: str, target: str) -> bool:
        destination = self._path(target)
        self._fs.mkdirs(destination.getParent())
        return self._fs.rename(self._path(source), destination)

    def discard(self, folder: str) -> None:
        """Delete a folder recursively. Only use on a folder that the caller just created with a generated name."""
        self._fs.delete(self._path(folder), True)
