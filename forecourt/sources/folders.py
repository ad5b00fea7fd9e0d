"""Folder operations using the Hadoop file system that the session resolves for a path."""

import uuid

from pyspark.sql import SparkSession


class Folder:
    """A folder path, resolved the same way as by Spark's readers and writers. It does not have to exist."""

    def __init__(self, spark: SparkSession, path: str):
        self._path = spark._jvm.org.apache.hadoop.fs.Path(path)
        self._file_system = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    @property
    def uri(self) -> str:
        """The fully qualified path, including the scheme."""
        return self._file_system.makeQualified(self._path).toString()

    def exists(self) -> bool:
        return self._file_system.exists(self._path)

    def contains(self, relative_path: str) -> bool:
        return self._file_system.exists(self._path.suffix(f"/{relative_path}"))

    def names(self) -> list[str]:
        """Return the names of the direct children, or an empty list if the folder does not exist."""
        if not self.exists():
            return []
        return [
            entry.getPath().getName()
            for entry in self._file_system.listStatus(self._path)
        ]

    def size(self) -> int:
        """Return the total size in bytes of all files at or under this path."""
        return self._file_system.getContentSummary(self._path).getLength()

    def create(self) -> None:
        self._file_system.mkdirs(self._path)


class NewFolder(Folder):
    """A folder that must not exist yet, so only its creator can delete it with `discard`."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        if self.exists():
            raise FileExistsError(f"{path} exists already")

    def discard(self) -> None:
        self._file_system.delete(self._path, True)
        self._file_system.cancelDeleteOnExit(self._path)


class TemporaryFolder(NewFolder):
    """A new, randomly named folder that is deleted on `discard` or application exit."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        super().__init__(spark, f"{parent}/{prefix}-{uuid.uuid4().hex}")
        self.create()
        self._file_system.deleteOnExit(self._path)
