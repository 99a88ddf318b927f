"""Hadoop FileSystem helpers for file operations that the DataFrame API does not provide."""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import SparkSession


class Folder:
    """A directory on HDFS, an object store or, in local mode, the local disk."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self.location = location.rstrip("/")
        self._new_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._files = self._path("").getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def __truediv__(self, relative_path: str) -> str:
        return f"{self.location}/{relative_path}"

    def _path(self, relative_path: str):
        return self._new_path(self / relative_path)

    def uri(self) -> str:
        """Return the fully qualified URI, for libraries that do not use Spark's default file system."""
        return self._files.makeQualified(self._path("")).toUri().toASCIIString()

    def create(self, relative_path: str = "") -> None:
        self._files.mkdirs(self._path(relative_path))

    def exists(self, relative_path: str = "") -> bool:
        return self._files.exists(self._path(relative_path))

    def names(self, relative_path: str = "") -> list[str]:
        """List the entry names in a subdirectory, or return an empty list if it does not exist."""
        entries = (
            self._files.listStatus(self._path(relative_path))
            if self.exists(relative_path)
            else []
        )
        return [entry.getPath().getName() for entry in entries]

    def size(self, relative_path: str) -> int:
        """Return the total size in bytes of all files in a subdirectory."""
        return self._files.getContentSummary(self._path(relative_path)).getLength()

    def read_text(self, relative_path: str) -> str:
        if not self.exists(relative_path):
            raise FileNotFoundError(f"{self / relative_path} does not exist")
        stream = self._files.open(self._path(relative_path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, relative_path: str, text: str) -> None:
        """Create a text file atomically by renaming a temp file. Raise `FileExistsError` if the target exists."""
        target_path = self._path(relative_path)
        temp_path = self._path(f"{relative_path}.{uuid4().hex}.pending")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()
        if self._files.exists(target_path) or not self._files.rename(
            temp_path, target_path
        ):
            raise FileExistsError(self / relative_path)


class TemporaryFolder(Folder):
    """A temporary subdirectory of `parent`, deleted by `remove` or when the Spark application exits."""

    def __init__(self, spark: SparkSession, parent: str) -> None:
        super().__init__(spark, f"{parent.rstrip('/')}/tallyhouse-{uuid4().hex}")
        self.create()
        self._files.deleteOnExit(self._path(""))

    def remove(self) -> None:
        self._files.delete(self._path(""), True)
        self._files.cancelDeleteOnExit(self._path(""))
