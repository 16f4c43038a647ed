"""File operations that Spark's readers and writers don't provide, for any Hadoop file system."""

from pyspark.sql import SparkSession


class StorageDirectory:
    """A directory on shared storage, with helpers to list entries and read and write small text files."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path).rstrip("/")
        self._as_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._root = self._as_path(self.path)
        hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
        self._files = self._root.getFileSystem(hadoop_conf)

    @property
    def location(self) -> str:
        """The fully qualified URI, which catalogs and readers resolve to the same location."""
        return self._files.makeQualified(self._root).toString()

    def names(self) -> list[str]:
        """List entry names non-recursively, or return an empty list if the directory doesn't exist."""
        if not self._files.exists(self._root):
            return []
        return [
            entry.getPath().getName() for entry in self._files.listStatus(self._root)
        ]

    def contains(self, name: str) -> bool:
        """Return whether the relative path exists."""
        return self._files.exists(self._inside(name))

    def read_text(self, name: str) -> str:
        """Read a small UTF-8 file into a string."""
        stream = self._files.open(self._inside(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Create a small text file atomically by writing to a temporary path and renaming it."""
        temp_path = self._inside(f"{name}.unfinished")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if not self._files.rename(temp_path, self._inside(name)):
            raise OSError(f"Could not create {self.path}/{name}")

    def _inside(self, name: str):
        return self._as_path(f"{self.path}/{name}")
