"""Intermediate files in storage shared by all executors, so they survive the loss of a node."""

import tempfile
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"
_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def shared_root(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`. Only a one-machine session may leave it unset."""
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if root is None:
        if sc.master.partition("[")[0] != "local":
            raise ValueError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="memberflow-"))
        root = sc.getCheckpointDir()
    return root.rstrip("/")


def new_temp_path(spark: SparkSession, label: str) -> str:
    """Return a unique directory path under the shared root."""
    return f"{shared_root(spark)}/{label}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame, label: str) -> DataFrame:
    """Write `rows` to Parquet in shared storage and read them back to truncate their lineage.

    Unlike a checkpoint, this also gives the query planner accurate size statistics.
    """
    spark = rows.sparkSession
    path = new_temp_path(spark, label)
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


class WorkingTable:
    """Intermediate table for an iterative algorithm that retains only its latest version.

    Each write deletes the previous version written by this instance and has Spark clean up the
    write's shuffle files immediately instead of waiting for garbage collection.
    """

    def __init__(
        self, spark: SparkSession, label: str, options: Mapping[str, str] | None = None
    ):
        self._spark = spark
        self._folder = Folder(spark, new_temp_path(spark, label))
        self._options = options or {}
        self._version = 0

    def write(self, rows: DataFrame) -> DataFrame:
        """Replace the table with `rows`, which may derive from it, and return them with truncated lineage."""
        path = f"{self._folder.path}/{self._version + 1}"
        with _eager_shuffle_cleanup(self._spark):
            rows.write.options(**self._options).parquet(path)
        self.remove()
        self._version += 1
        return self._spark.read.schema(rows.schema).parquet(path)

    def remove(self) -> None:
        """Delete the latest version. Call this only when nothing will read it again."""
        if self._version:
            self._folder.remove(str(self._version))


@contextmanager
def _eager_shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable shuffle file cleanup, unless it is already configured explicitly."""
    if spark.conf.get(_SHUFFLE_CLEANUP_SETTING, None) is not None:
        yield
        return
    spark.conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
    try:
        yield
    finally:
        spark.conf.unset(_SHUFFLE_CLEANUP_SETTING)


class Folder:
    """Manages small control files in a directory on any Hadoop-compatible file system."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path.rstrip("/")
        self._new_path = spark._jvm.org.apache.hadoop.fs.Path
        self._files = self._new_path(path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def _at(self, name: str):
        return self._new_path(f"{self.path}/{name}")

    def exists(self, name: str) -> bool:
        return self._files.exists(self._at(name))

    def is_file(self, name: str) -> bool:
        return self.exists(name) and self._files.getFileStatus(self._at(name)).isFile()

    def size(self, name: str) -> int:
        """Return the size in bytes of a file, or of all files in a subdirectory."""
        return self._files.getContentSummary(self._at(name)).getLength()

    def entries(self, name: str) -> list[str]:
        """Return the entry names in a subdirectory, or an empty list if it does not exist."""
        if not self.exists(name):
            return []
        return [
            status.getPath().getName()
            for status in self._files.listStatus(self._at(name))
        ]

    def read_text(self, name: str) -> str:
        stream = self._files.open(self._at(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Create a text file atomically. An existing file is never overwritten."""
        temp_path = self._at(f"{name}.{uuid.uuid4().hex}.draft")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.exists(name) or not self._files.rename(temp_path, self._at(name)):
            raise FileExistsError(f"{self.path}/{name}")

    def remove(self, name: str) -> None:
        self._files.delete(self._at(name), True)
