"""File system operations that Spark's readers and writers do not provide."""

from fnmatch import fnmatchcase

from pyspark.sql import SparkSession


class Location:
    """A path on the Hadoop file system that the session is configured for."""

    def __init__(self, spark: SparkSession, path: str):
        self._hadoop_path = getattr(
            spark.sparkContext._jvm, "org.apache.hadoop.fs.Path"
        )
        hadoop_conf = spark.sparkContext._jsc.hadoopConfiguration()
        self._path = self._hadoop_path(path)
        self._system = self._path.getFileSystem(hadoop_conf)

    def absolute(self) -> str:
        return self._system.makeQualified(self._path).toString()

    def exists(self) -> bool:
        return self._system.exists(self._path)

    def is_file(self) -> bool:
        return self._system.isFile(self._path)

    def holds(self, pattern: str) -> bool:
        """Check recursively for a file name matching `pattern`, stopping at the first match."""
        files = self._system.listFiles(self._path, True)
        while files.hasNext():
            if fnmatchcase(files.next().getPath().getName(), pattern):
                return True
        return False

    def matches(self) -> list[str]:
        """Expand this path as a glob pattern and return the matching paths."""
        return [
            status.getPath().toString()
            for status in self._system.globStatus(self._path) or []
        ]

    def rename(self, new_path: str) -> None:
        if not self._system.rename(self._path, self._hadoop_path(new_path)):
            raise OSError(f"Could not rename {self.absolute()} to {new_path}")

    def write_text(self, text: str) -> None:
        """Create a small text file; fail if it already exists."""
        stream = self._system.create(self._path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def read_text(self) -> str:
        stream = self._system.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()


class ManagedDirectory(Location):
    """A new directory created by this application, and therefore the only kind it may delete."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        if self.exists():
            raise FileExistsError(path)
        self.path = path
        self._system.mkdirs(self._path)
        self._system.deleteOnExit(self._path)

    def remove(self) -> None:
        """Delete the directory now instead of on application exit."""
        self._system.delete(self._path, True)
        self._system.cancelDeleteOnExit(self._path)
