"""Paths on any Hadoop-compatible file system: local, HDFS or an object store."""

from uuid import uuid4

from pyspark.sql import SparkSession


class StoragePath:
    """A Hadoop path wrapper for file operations that DataFrame readers and writers do not provide."""

    def __init__(self, spark: SparkSession, location: str):
        self._spark = spark
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(location)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __str__(self) -> str:
        return self._files.makeQualified(self._path).toString()

    def __truediv__(self, name: str) -> "StoragePath":
        return StoragePath(self._spark, f"{self}/{name}")

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def names(self, required: bool = False) -> list[str]:
        """Return the folder's sorted entry names, skipping hidden entries as Spark's readers do."""
        if not self.exists():
            if required:
                raise FileNotFoundError(f"{self} does not exist")
            return []
        names = (
            entry.getPath().getName() for entry in self._files.listStatus(self._path)
        )
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def matches(self) -> int:
        """Count the entries that match this path as a glob pattern."""
        return len(self._files.globStatus(self._path) or ())

    def size(self) -> int:
        return self._files.getContentSummary(self._path).getLength()

    def make_folder(self) -> None:
        self._files.mkdirs(self._path)

    def move_to(self, target: "StoragePath") -> None:
        if target.exists():
            raise FileExistsError(f"{target} already exists")
        if not self._files.rename(self._path, target._path):
            raise OSError(f"could not move {self} to {target}")

    def read_text(self) -> str:
        stream = self._files.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        self.write_bytes(text.encode())

    def write_bytes(self, content: bytes) -> None:
        """Write ``content`` to a new file, failing if the file already exists."""
        stream = self._files.create(self._path, False)
        try:
            stream.write(content)
        finally:
            stream.close()


class TemporaryFolder(StoragePath):
    """A new, randomly named folder under ``parent``. This is the only path type that supports deletion."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        super().__init__(spark, f"{parent}/{prefix}-{uuid4().hex}")

    @classmethod
    def beside(
        cls, spark: SparkSession, location: str, label: str
    ) -> "TemporaryFolder":
        """Return a hidden sibling of ``location`` on the same file system."""
        parent, _, name = str(StoragePath(spark, location)).rpartition("/")
        return cls(spark, parent, f".{name}.{label}")

    def remove(self) -> None:
        self._files.delete(self._path, True)

    def remove_at_exit(self) -> None:
        self.make_folder()
        self._files.deleteOnExit(self._path)
