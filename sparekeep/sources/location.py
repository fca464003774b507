"""File utilities built on the Hadoop FileSystem API, supporting any URI that Spark can read."""

from functools import cached_property

from pyspark.sql import SparkSession

from sparekeep.errors import SourceError


class Location:
    """A file or folder on a local disk, HDFS or an object store."""

    def __init__(self, spark: SparkSession, uri: str) -> None:
        self.spark = spark
        self.uri = str(uri).rstrip("/")

    def __truediv__(self, name: str) -> "Location":
        return Location(self.spark, f"{self.uri}/{name}")

    def __str__(self) -> str:
        return self.uri

    @cached_property
    def hadoop_path(self):
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.uri)

    @cached_property
    def file_system(self):
        return self.hadoop_path.getFileSystem(self.spark._jsc.hadoopConfiguration())

    def absolute_uri(self) -> str:
        return self.file_system.makeQualified(self.hadoop_path).toString()

    def exists(self) -> bool:
        return self.file_system.exists(self.hadoop_path)

    def require(self) -> None:
        if not self.exists():
            raise SourceError(f"The input {self} does not exist.")

    def size(self) -> int:
        """Return the total size in bytes of all files at or under this location."""
        return self.file_system.getContentSummary(self.hadoop_path).getLength()

    def make_folder(self) -> None:
        self.file_system.mkdirs(self.hadoop_path)

    def names(self) -> list[str]:
        """Return the folder's sorted entry names, excluding those that Spark treats as hidden."""
        if not self.exists():
            return []
        entries = self.file_system.listStatus(self.hadoop_path)
        names = (entry.getPath().getName() for entry in entries)
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def last_name(self) -> str | None:
        """Return the entry name that sorts last, without fetching the full listing from the JVM."""
        sorted_entries = self.file_system.globStatus((self / "*").hadoop_path)
        return sorted_entries[-1].getPath().getName() if sorted_entries else None

    def read_text(self) -> str:
        stream = self.file_system.open(self.hadoop_path)
        try:
            return bytes(stream.readAllBytes()).decode("utf-8")
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        stream = self.file_system.create(self.hadoop_path)
        try:
            stream.write(text.encode("utf-8"))
        finally:
            stream.close()

    def move_to(self, target: "Location") -> None:
        """Rename to `target`, which must not exist yet."""
        if target.exists():
            raise FileExistsError(target.uri)
        self.file_system.mkdirs(target.hadoop_path.getParent())
        if not self.file_system.rename(self.hadoop_path, target.hadoop_path):
            error_cls = FileExistsError if target.exists() else OSError
            raise error_cls(f"could not move {self} to {target}")
