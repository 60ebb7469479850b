"""Metadata file and directory operations on any file system that Spark is configured for."""

from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import SparkSession


class HadoopFileSystem:
    """Wrapper around the Hadoop file system for `root`. Not used to read or write table rows."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._paths_of = getattr(spark._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths
        self._as_sequence = getattr(spark._jvm, "scala.Predef").genericWrapArray
        hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
        self._system = self._path(root).getFileSystem(hadoop_conf)
        self._own_folders: set[str] = set()

    def exists(self, path: str) -> bool:
        return self._system.exists(self._path(path))

    def names_in(self, directory: str) -> list[str]:
        """Return a directory's sorted entry names, or an empty list if it does not exist."""
        if not self.exists(directory):
            return []
        paths = self._paths_of(self._system.listStatus(self._path(directory)))
        # Join the paths in the JVM to avoid one Py4J call per entry.
        joined_paths = self._as_sequence(paths).mkString("\n")
        return sorted(path.rpartition("/")[2] for path in joined_paths.splitlines())

    def read_text(self, path: str) -> str:
        stream = self._system.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, path: str, text: str) -> None:
        """Create or overwrite a text file."""
        stream = self._system.create(self._path(path), True)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def publish_text(self, path: str, text: str) -> None:
        """Create a new file atomically by writing a temporary file and renaming it."""
        temp_path = f"{path.rpartition('/')[0]}/.{uuid4().hex}.draft"
        self.write_text(temp_path, text)
        if not self._system.rename(self._path(temp_path), self._path(path)):
            raise OSError(f"could not create {path}")

    def make_folder(self, path: str) -> None:
        self._system.mkdirs(self._path(path))

    def note_as_own(self, directory: str) -> None:
        """Record that the current run created a directory and all of its contents."""
        self._own_folders.add(directory)

    def remove_if_own(self, directory: str) -> bool:
        """Delete a directory and return True if the current run created it; otherwise return False."""
        if self._own_folders.isdisjoint({directory, directory.rpartition("/")[0]}):
            return False
        self._system.delete(self._path(directory), True)
        return True

    def make_temporary_folder(self, parent: str, prefix: str) -> str:
        """Create a uniquely named directory that is deleted when the application exits."""
        path = f"{parent.rstrip('/')}/{prefix}-{uuid4().hex}"
        self.make_folder(path)
        self._system.deleteOnExit(self._path(path))
        return path

    @contextmanager
    def temporary_folder(self, parent: str, prefix: str) -> Iterator[str]:
        """Yield a uniquely named directory that is deleted when the context exits."""
        path = self.make_temporary_folder(parent, prefix)
        try:
            yield path
        finally:
            self._system.delete(self._path(path), True)
            self._system.cancelDeleteOnExit(self._path(path))
