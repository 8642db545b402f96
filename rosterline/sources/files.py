"""Basic file operations for any file system Spark is configured to access."""

from __future__ import annotations

from pyspark.sql import SparkSession


class HadoopFileSystem:
    """Wrapper around the Hadoop ``FileSystem`` for ``location``."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._fs = self._path(location).getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self, path: str) -> bool:
        return self._fs.exists(self._path(path))

    def any_match(self, pattern: str) -> bool:
        """Return whether the glob pattern matches any file or directory."""
        return bool(self._fs.globStatus(self._path(pattern)))

    def size(self, path: str) -> int:
        """Return the total size of a file or directory tree in bytes."""
        return self._fs.getContentSummary(self._path(path)).getLength()

    def census(self, path: str) -> tuple[int, int, int]:
        """Return the directory count, file count and total bytes of a directory tree, including its root."""
        summary = self._fs.getContentSummary(self._path(path))
        return summary.getDirectoryCount(), summary.getFileCount(), summary.getLength()

    def read_text(self, path: str) -> str | None:
        """Return the contents of a small text file, or None if it does not exist."""
        if not self.exists(path):
            return None
        stream = self._fs.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, path: str, text: str) -> None:
        stream = self._fs.create(self._path(path), True)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()

    def publish(self, source_path: str, target_path: str) -> None:
        """Commit a completed file or directory with a single rename. The target must not exist."""
        if self.exists(target_path):
            raise FileExistsError(target_path)
        if not self._fs.rename(self._path(source_path), self._path(target_path)):
            raise OSError(f"could not rename {source_path} to {target_path}")

    def make_folder(self, path: str) -> None:
        self._fs.mkdirs(self._path(path))

    def make_temporary_folder(self, path: str) -> None:
        """Create a new directory that is deleted when the Spark application exits."""
        if self.exists(path):
            raise FileExistsError(path)
        self.make_folder(path)
        self._fs.deleteOnExit(self._path(path))

    def discard(self, temp_dir: str) -> None:
        """Recursively delete a temporary directory created by the caller."""
        self._fs.delete(self._path(temp_dir), True)
        self._fs.cancelDeleteOnExit(self._path(temp_dir))
