"""Hadoop file system helpers for operations that Spark's readers and writers don't provide."""

from __future__ import annotations

from uuid import uuid4

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is a single file."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.isFile(hadoop_path)


class Folder:
    """A directory of small text files or subdirectories, which may not exist yet."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._new_path = spark._jvm.org.apache.hadoop.fs.Path
        self._fs, self._path = _resolve_hadoop_path(spark, path)

    @property
    def location(self) -> str:
        """The fully qualified path, including the file system scheme."""
        return self._fs.makeQualified(self._path).toString()

    def names(self) -> list[str]:
        """List entry names in ascending order, skipping hidden ones that Spark's readers ignore."""
        if not self._fs.exists(self._path):
            return []
        names = (entry.getPath().getName() for entry in self._fs.listStatus(self._path))
        return sorted(name for name in names if not name.startswith((".", "_")))

    def has(self, name: str) -> bool:
        """Return whether an entry with the given name exists."""
        return self._fs.exists(self._new_path(self._path, name))

    def read(self, name: str) -> str:
        """Read the contents of a small text file."""
        stream = self._fs.open(self._new_path(self._path, name))
        try:
            return bytes(stream.readAllBytes()).decode("utf-8")
        finally:
            stream.close()

    def create(self, name: str, text: str) -> None:
        """Atomically create a small text file, failing if it already exists."""
        temp_path = self._new_path(self._path, f".draft-{uuid4().hex}")
        target_path = self._new_path(self._path, name)
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(text.encode("utf-8"))
        finally:
            stream.close()
        if self._fs.exists(target_path) or not self._fs.rename(temp_path, target_path):
            raise FileExistsError(f"another writer has created {target_path}")


class NewFolder:
    """A directory this application is about to create. Pre-existing ones may not be deleted."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark, self._path = spark, path
        fs, hadoop_path = _resolve_hadoop_path(spark, path)
        if fs.exists(hadoop_path):
            raise FileExistsError(f"{path} is not new")

    def remove(self, entry: str = "") -> None:
        """Recursively delete the directory, or only the given ``entry`` in it."""
        fs, hadoop_path = _resolve_hadoop_path(self._spark, f"{self._path}/{entry}")
        fs.delete(hadoop_path, True)

    def remove_on_exit(self) -> None:
        """Mark the directory for deletion when the application exits."""
        fs, hadoop_path = _resolve_hadoop_path(self._spark, self._path)
        fs.deleteOnExit(hadoop_path)


def _resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
