"""File utilities for any file system that Spark can access."""

from __future__ import annotations

import uuid
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession


class HadoopPath:
    """A path on a Hadoop-compatible file system, such as HDFS, an object store or local disk."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")

    def __truediv__(self, name: str) -> HadoopPath:
        return HadoopPath(self.spark, f"{self.path}/{name}")

    @property
    def uri(self) -> str:
        """The fully qualified path, including its scheme."""
        return self._fs.makeQualified(self._path).toString()

    @property
    def parent(self) -> HadoopPath:
        return HadoopPath(self.spark, self.uri.rpartition("/")[0])

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def make_folder(self) -> None:
        if not self._fs.mkdirs(self._path):
            raise OSError(f"Cannot create the folder {self.path}")

    def names(self, pattern: str = "*") -> list[str]:
        """Return the sorted names in this folder that match a glob pattern."""
        matches = self._matches(pattern)
        return [matches[i].getPath().getName() for i in range(len(matches))]

    def last_name(self, pattern: str) -> str | None:
        """Return the lexicographically last name in this folder matching a glob pattern, or None."""
        matches = self._matches(pattern)
        return matches[len(matches) - 1].getPath().getName() if matches else None

    def read_text(self) -> str:
        stream = self._fs.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode("utf-8")
        finally:
            stream.close()

    def publish_text(self, text: str) -> None:
        self.publish_bytes(text.encode("utf-8"))

    def publish_bytes(self, content: bytes) -> None:
        """Create this file atomically by renaming a temporary file. The target must not exist."""
        parent_dir = self.path.rpartition("/")[0]
        temp_file = HadoopPath(self.spark, f"{parent_dir}/_draft-{uuid.uuid4().hex}")
        stream = self._fs.create(temp_file._path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        temp_file.rename(self)

    def rename(self, target: HadoopPath) -> None:
        """Rename this file or folder. The target must not exist."""
        if target.exists():
            raise FileExistsError(target.path)
        if not target._fs.rename(self._path, target._path):
            raise OSError(f"Cannot rename {self.path} to {target.path}")

    @cached_property
    def _path(self):
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)

    @cached_property
    def _fs(self):
        return self._path.getFileSystem(self.spark._jsc.hadoopConfiguration())

    def _matches(self, pattern: str):
        return self._fs.globStatus((self / pattern)._path) or []


class ManagedFolder(HadoopPath):
    """A uniquely named folder owned by this run. Only managed folders support deletion.

    When used as a context manager, the folder is deleted on exit.
    """

    def __init__(self, parent: HadoopPath, prefix: str):
        self.name = f"{prefix}_{uuid.uuid4().hex}"
        super().__init__(parent.spark, f"{parent.path}/{self.name}")

    def __enter__(self) -> ManagedFolder:
        return self

    def __exit__(self, *exc_info) -> None:
        self.remove()

    def remove(self) -> None:
        self._fs.delete(self._path, True)

    def remove_at_exit(self) -> None:
        """Create the folder and register it for deletion when the Spark application ends."""
        self.make_folder()
        self._fs.deleteOnExit(self._path)

    def store(self, df: DataFrame, compression: str | None = None) -> DataFrame:
        """Write ``df`` to this folder as Parquet and return a DataFrame backed by those files."""
        df.write.parquet(self.path, compression=compression)
        return self.spark.read.schema(df.schema).parquet(self.path)


def list_data_files(spark: SparkSession, *paths: str) -> DataFrame:
    """Return the ``path``, ``length`` and ``modificationTime`` of the data files at these paths."""
    return spark.read.format("binaryFile").load(list(paths)).drop("content")
