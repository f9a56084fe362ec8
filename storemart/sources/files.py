"""Small-file access through the Hadoop FileSystem API, so that paths resolve the same way as in Spark."""

import uuid

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession


class Folder:
    """A directory on any file system accessible to Spark. It does not have to exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._path = self._hadoop_path(path)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def names(self) -> list[str]:
        """Return the sorted names of the directory's immediate children."""
        if not self._files.exists(self._path):
            return []
        return sorted(
            entry.getPath().getName() for entry in self._files.listStatus(self._path)
        )

    def last_name(self, pattern: str) -> str | None:
        """Return the last name in sort order that matches a glob pattern, or None if there is no match."""
        matches = self._files.globStatus(self._hadoop_path(self._path, pattern))
        return matches[-1].getPath().getName() if matches else None

    def holds(self, name: str) -> bool:
        """Return whether the directory contains a file or subdirectory with this name."""
        return self._files.exists(self._hadoop_path(self._path, name))

    def remove(self) -> None:
        """Delete the directory recursively. Use only on directories written by the current run."""
        self._files.delete(self._path, True)

    def move_to(self, path: str) -> bool:
        """Move the directory to a new path and return True on success. Use only on directories written by this run.

        Returns False if the source is missing or the move crosses file systems, mount points or encryption zones.
        """
        target = self._hadoop_path(path)
        is_same_fs = (
            target.getFileSystem(self._files.getConf()).getUri() == self._files.getUri()
        )
        if (
            not is_same_fs
            or not self._files.exists(self._path)
            or self._files.exists(target)
        ):
            return False
        self._files.mkdirs(target.getParent())
        try:
            return self._files.rename(self._path, target)
        except Py4JJavaError:
            return False

    def read_text(self, name: str) -> str:
        """Return the contents of a small UTF-8 file."""
        stream = self._files.open(self._hadoop_path(self._path, name))
        try:
            return stream.readAllBytes().decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Create a text file atomically. Never overwrites an existing file."""
        target = self._hadoop_path(self._path, name)
        temp_path = self._hadoop_path(self._path, f"_pending-{uuid.uuid4().hex}")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self._files.exists(target) or not self._files.rename(temp_path, target):
            raise FileExistsError(target.toString())
