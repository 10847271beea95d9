"""Basic file operations for any Hadoop-compatible file system that Spark can access."""

from contextlib import closing
from uuid import uuid4

from pyspark.sql import SparkSession


class Location:
    """A file or directory, accessed via the Hadoop FileSystem API with the session credentials."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")

    def __truediv__(self, name: str) -> "Location":
        return Location(self.spark, f"{self.path}/{name}")

    @property
    def name(self) -> str:
        return self.path.rpartition("/")[2]

    def qualified_path(self) -> str:
        """Return the fully qualified URI, which cannot be mistaken for a relative path."""
        fs, path = self._resolve()
        return fs.makeQualified(path).toString()

    def exists(self) -> bool:
        fs, path = self._resolve()
        return fs.exists(path)

    def is_file(self) -> bool:
        fs, path = self._resolve()
        return fs.isFile(path)

    def size(self) -> int:
        """Return the size in bytes of the file, or of all files under the directory."""
        fs, path = self._resolve()
        return fs.getContentSummary(path).getLength()

    def children(self) -> list[str]:
        """Return the directory's sorted entry names, or an empty list if it does not exist."""
        fs, path = self._resolve()
        if not fs.exists(path):
            return []
        return sorted(status.getPath().getName() for status in fs.listStatus(path))

    def create(self, text: str = "") -> None:
        """Create a small file, failing if it already exists.

        Creating an empty file is atomic on any file system.
        """
        fs, path = self._resolve()
        with closing(fs.create(path, False)) as stream:
            stream.write(text.encode())

    def text(self) -> str:
        """Read the contents of a small file as text."""
        fs, path = self._resolve()
        with closing(fs.open(path)) as stream:
            return bytes(stream.readAllBytes()).decode()

    def _resolve(self):
        path = getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path


class ManagedFolder(Location):
    """A directory with a unique random name. This is the only kind of path that jobs delete."""

    def __init__(self, parent: Location, prefix: str):
        super().__init__(parent.spark, f"{parent.path}/{prefix}-{uuid4().hex}")

    def discard(self) -> None:
        fs, path = self._resolve()
        fs.delete(path, True)
