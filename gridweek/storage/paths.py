"""Path utilities for small metadata files on any Hadoop-compatible file system."""

import json
from dataclasses import dataclass, field
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession


@dataclass(frozen=True)
class Location:
    """A file or folder path, resolved using the session's Hadoop configuration."""

    spark: SparkSession = field(repr=False, compare=False)
    path: str

    def __truediv__(self, name: str) -> "Location":
        return Location(self.spark, f"{self.path.rstrip('/')}/{name}")

    @property
    def name(self) -> str:
        return self.path.rstrip("/").rpartition("/")[2]

    @property
    def uri(self) -> str:
        """The fully qualified URI, including the scheme, which resolves identically on every node."""
        return (
            self._file_system.makeQualified(self._hadoop_path).toUri().toASCIIString()
        )

    def exists(self) -> bool:
        return self._file_system.exists(self._hadoop_path)

    def is_folder(self) -> bool:
        return self._file_system.isDirectory(self._hadoop_path)

    def require_folder(self, label: str) -> "Location":
        if not self.is_folder():
            raise NotADirectoryError(f"The {label} folder {self.path} does not exist")
        return self

    def names(self, prefix: str) -> list[str]:
        """Return the sorted entry names that start with ``prefix``, or an empty list if the folder does not exist."""
        statuses = (
            self._file_system.listStatus(self._hadoop_path) if self.exists() else []
        )
        names = (status.getPath().getName() for status in statuses)
        return sorted(name for name in names if name.startswith(prefix))

    def size(self) -> int:
        """Return the size in bytes of this file, or of all files in this folder."""
        return self._file_system.getContentSummary(self._hadoop_path).getLength()

    def claim(self) -> bool:
        """Create an empty marker file at this path. Return False if it already exists."""
        return self._file_system.createNewFile(self._hadoop_path)

    def read_json(self) -> dict:
        stream = self._file_system.open(self._hadoop_path)
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def write_json(self, content: dict) -> None:
        self.write_bytes(json.dumps(content, indent=1).encode())

    def write_bytes(self, content: bytes) -> None:
        """Write a new file atomically by writing to a temporary path and renaming it."""
        temp_path = Location(self.spark, f"{self.path}.draft")._hadoop_path
        stream = self._file_system.create(temp_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        if not self._file_system.rename(temp_path, self._hadoop_path):
            raise OSError(f"Could not write {self.path}")

    def create_folder(self) -> "OwnFolder":
        """Create this folder, failing if it already exists. Only folders created this way can be removed."""
        if self.exists() or not (self / "_CREATED").claim():
            raise FileExistsError(self.path)
        return OwnFolder(self.spark, self.path)

    @cached_property
    def _hadoop_path(self):
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)

    @cached_property
    def _file_system(self):
        return self._hadoop_path.getFileSystem(self.spark._jsc.hadoopConfiguration())


class OwnFolder(Location):
    """A folder created by the current run, which may therefore delete it."""

    def remove(self) -> None:
        self._file_system.delete(self._hadoop_path, True)

    def remove_on_exit(self) -> None:
        self._file_system.deleteOnExit(self._hadoop_path)


def list_input_files(df: DataFrame) -> DataFrame:
    """Return the URI of every input file of ``df`` as ``address``, including empty files that produce no rows.

    Spark's file listing is converted to rows inside the JVM, so no paths are transferred to Python.
    """
    spark, jvm = df.sparkSession, df.sparkSession._jvm
    file_uris = getattr(jvm, "scala.collection.immutable.ArraySeq").unsafeWrapArray(
        df._jdf.inputFiles()
    )
    java_dataset = spark._jsparkSession.createDataset(
        file_uris, getattr(jvm, "org.apache.spark.sql.Encoders").STRING()
    )
    return DataFrame(java_dataset.toDF(), spark).toDF("address").hint("rebalance")
