"""Small-file I/O on any storage accessible to Spark, through the Hadoop FileSystem API."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


class Folder:
    """A folder on HDFS, an object store or local disk. The constructor does not create it."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = path.rstrip("/")
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._fs = self._child("").getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self, name: str = "") -> bool:
        return self._fs.exists(self._child(name))

    def is_file(self, name: str) -> bool:
        return self._fs.getFileStatus(self._child(name)).isFile()

    def names(self) -> list[str]:
        """Return the sorted names of direct children, or an empty list if the folder is missing."""
        if not self.exists():
            return []
        return sorted(
            entry.getPath().getName() for entry in self._fs.listStatus(self._child(""))
        )

    def stamp(self, name: str) -> str:
        """Return a fingerprint (path, modification time and size) that changes on rewrite."""
        modified = self._fs.getFileStatus(self._child(name)).getModificationTime()
        size = self._fs.getContentSummary(self._child(name)).getLength()
        return f"{self.path}/{name} modified={modified} bytes={size}"

    def read_text(self, name: str) -> str:
        stream = self._fs.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Create a file atomically. Raise ``FileExistsError`` if it already exists."""
        temp_path = self._child(f".pending-{uuid.uuid4().hex}")
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.exists(name) or not self._fs.rename(temp_path, self._child(name)):
            raise FileExistsError(f"{self.path}/{name}")

    def exchange(self, name: str, replacement: str, keep_as: str) -> None:
        """Rename ``replacement`` to ``name``, backing up any existing entry as ``keep_as``.

        The backup is restored if the rename fails.
        """
        if had_entry := self.exists(name):
            self._rename(name, keep_as)
        try:
            self._rename(replacement, name)
        except BaseException:
            if had_entry:
                self._rename(keep_as, name)
            raise

    def remove(self) -> None:
        """Delete the folder recursively. Use only on folders created by this application."""
        self._fs.delete(self._child(""), True)

    def create_until_exit(self) -> None:
        """Create the folder and mark it for deletion on exit. No-op if it already exists."""
        if not self.exists():
            self._fs.mkdirs(self._child(""))
            self._fs.deleteOnExit(self._child(""))

    def _rename(self, name: str, new_name: str) -> None:
        if self.exists(new_name) or not self._fs.rename(
            self._child(name), self._child(new_name)
        ):
            raise OSError(f"cannot rename {self.path}/{name} to {new_name}")

    def _child(self, name: str):
        return self._hadoop_path(f"{self.path}/{name}")
