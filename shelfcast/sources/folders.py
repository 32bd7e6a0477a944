"""Hadoop FileSystem helpers and scratch folders on shared storage."""

import tempfile
import time
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from shelfcast.errors import ConfigurationError

SHARED_FOLDER_CONF_KEY = "spark.checkpoint.dir"
# Parquet write options for tables that scale with sales volume.
ZSTD_WRITE_OPTIONS = {"compression": "zstd"}


@dataclass(frozen=True)
class Location:
    """A file or folder on any file system that Spark supports: local disk, HDFS or an object store."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> "Location":
        return Location(self.spark, f"{self.path.rstrip('/')}/{name}")

    @property
    def name(self) -> str:
        return self.path.rstrip("/").rpartition("/")[2]

    @property
    def parent(self) -> "Location":
        return Location(
            self.spark, self.path.rstrip("/").removesuffix(self.name) or "."
        )

    def _resolve(self):
        sc = self.spark.sparkContext
        path = sc._jvm.org.apache.hadoop.fs.Path(self.path)
        return path.getFileSystem(sc._jsc.hadoopConfiguration()), path

    def exists(self) -> bool:
        file_system, path = self._resolve()
        return file_system.exists(path)

    def is_folder(self) -> bool:
        file_system, path = self._resolve()
        return file_system.getFileStatus(path).isDirectory()

    def count_data_files(self) -> int:
        """Count the entries in this folder that Spark would read, excluding marker and hidden files."""
        return self._count("[^_.]*")

    def _count(self, pattern: str) -> int:
        file_system, glob_path = (self / pattern)._resolve()
        return len(file_system.globStatus(glob_path))

    def require_replaceable(self) -> None:
        """Raise if the path exists and is not previous Spark output, to avoid overwriting unrelated files."""
        if self.exists() and not (
            self.is_folder() and self.count_data_files() == self._count("part-*")
        ):
            raise ConfigurationError(
                f"{self.path} holds something other than earlier output and is not replaced"
            )

    def names(self) -> list[str]:
        """Return the sorted entry names in this folder, or an empty list if it does not exist."""
        file_system, path = self._resolve()
        if not file_system.exists(path):
            return []
        return sorted(
            status.getPath().getName() for status in file_system.listStatus(path)
        )

    def uri(self) -> str:
        """Return the fully qualified URI, including the scheme, for use on any cluster node."""
        file_system, path = self._resolve()
        return file_system.makeQualified(path).toUri().toASCIIString()

    def size(self) -> int:
        """Return the size in bytes of this file, or of all files under this folder."""
        file_system, path = self._resolve()
        return file_system.getContentSummary(path).getLength()

    def write_bytes(self, content: bytes) -> None:
        """Create a small file atomically by writing to a temporary path and renaming it."""
        file_system, path = self._resolve()
        _, temp_path = (self.parent / f"_unfinished-{uuid4().hex}")._resolve()
        stream = file_system.create(temp_path)
        try:
            stream.write(content)
        finally:
            stream.close()
        if not file_system.rename(temp_path, path):
            raise OSError(f"could not create {self.path}")

    def read_bytes(self) -> bytes:
        """Read a small file into memory."""
        file_system, path = self._resolve()
        stream = file_system.open(path)
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def new_folder(self, prefix: str) -> "OwnFolder":
        """Create a uniquely named subfolder. Names with the same prefix sort by creation time."""
        folder = OwnFolder(
            self.spark, (self / f"{prefix}-{time.time_ns()}-{uuid4().hex[:8]}").path
        )
        file_system, path = folder._resolve()
        file_system.mkdirs(path)
        return folder


class OwnFolder(Location):
    """A uniquely named folder created by this run. The library never deletes any other folder."""

    def remove(self) -> None:
        file_system, path = self._resolve()
        file_system.delete(path, True)

    def remove_on_exit(self) -> None:
        file_system, path = self._resolve()
        file_system.deleteOnExit(path)


def get_shared_folder(spark: SparkSession) -> Location:
    """Return the checkpoint folder shared by all executors. It may be left unset only in local mode."""
    sc = spark.sparkContext
    path = spark.conf.get(SHARED_FOLDER_CONF_KEY, None) or sc.getCheckpointDir()
    if path:
        return Location(spark, path)
    if sc.master.partition("[")[0] == "local":
        return Location(spark, tempfile.gettempdir())
    raise ConfigurationError(
        f"set {SHARED_FOLDER_CONF_KEY} to a folder that every executor can read and write"
    )


def create_scratch_folder(spark: SparkSession) -> Location:
    """Create an empty folder on shared storage that is deleted when the application exits."""
    folder = get_shared_folder(spark).new_folder("shelfcast")
    folder.remove_on_exit()
    return folder


@contextmanager
def working_folder(spark: SparkSession) -> Iterator[Location]:
    """Create an empty folder on shared storage that is deleted at the end of the ``with`` block."""
    folder = get_shared_folder(spark).new_folder("shelfcast")
    try:
        yield folder
    finally:
        folder.remove()


def materialize(
    rows: DataFrame, within: Location | None = None, **options
) -> DataFrame:
    """Write ``rows`` to Parquet and read them back, so they are computed once and survive executor loss.

    The files are written under ``within`` and share its lifetime. By default they go to a scratch folder that is
    deleted when the application exits. ``options`` are passed to the Parquet writer.
    """
    spark = rows.sparkSession
    path = ((within or create_scratch_folder(spark)) / f"rows-{uuid4().hex}").path
    rows.write.options(**options).parquet(path)
    return spark.read.schema(rows.schema).parquet(path)
