"""File operations that Spark's readers and writers do not provide, for any Hadoop file system."""

from __future__ import annotations

from pyspark.sql import SparkSession


class FileSystem:
    """Wrapper around the Hadoop file system for ``path``, using the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._files = self._path(path).getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def absolute(self, path: str) -> str:
        return self._files.makeQualified(self._path(path)).toString()

    def names(self, folder: str) -> list[str]:
        """List the entries in ``folder`` that Spark would read. Return an empty list if it does not exist."""
        path = self._path(folder)
        if not self._files.exists(path):
            return []
        names = (status.getPath().getName() for status in self._files.listStatus(path))
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def make_folder(self, path: str) -> None:
        if not self._files.mkdirs(self._path(path)):
            raise OSError(f"Could not create {path}")

    def move(self, source: str, destination: str) -> None:
        if not self._files.rename(self._path(source), self._path(destination)):
            raise OSError(f"Could not move {source} to {destination}")

    def write_text(self, path: str, text: str) -> None:
        self.write_bytes(path, text.encode())

    def write_bytes(self, path: str, content: bytes) -> None:
        """Write a new small file; fails if ``path`` exists."""
        stream = self._files.create(self._path(path), False)
        try:
            stream.write(content)
        finally:
            stream.close()

    def remove_folder(self, path: str) -> None:
        """Delete a folder recursively. Only ``WorkFolder`` calls this, on its own path."""
        self._files.delete(self._path(path), True)
