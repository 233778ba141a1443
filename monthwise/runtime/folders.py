"""Helpers for paths on any Hadoop-compatible file system and for shared scratch space."""

from __future__ import annotations

import re
import tempfile
import uuid
from datetime import datetime, timezone
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from monthwise.runtime.session import temporary_settings

CHECKPOINT_SETTING = "spark.checkpoint.dir"

# Shuffle files are not read again once an intermediate result is materialized. By default they
# would stay on the executors' disks until garbage collection triggers their cleanup.
_SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


class Location:
    """A file or folder on HDFS, an object store or the local disk."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = path.rstrip("/")

    def __truediv__(self, name: str) -> Location:
        return Location(self.spark, f"{self.path}/{name}")

    @property
    def name(self) -> str:
        return self.path.rpartition("/")[2]

    @cached_property
    def _handle(self):
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)

    @cached_property
    def _file_system(self):
        return self._handle.getFileSystem(self.spark._jsc.hadoopConfiguration())

    def exists(self) -> bool:
        return self._file_system.exists(self._handle)

    def folders(self) -> list[str]:
        """Return the sorted names of direct subfolders, or an empty list if the path is missing."""
        if not self.exists():
            return []
        entries = self._file_system.listStatus(self._handle)
        return sorted(
            entry.getPath().getName() for entry in entries if entry.isDirectory()
        )

    def names_matching(self, pattern: str) -> list[str]:
        """Return sorted names of direct children matching ``pattern``, fetched in one batch."""
        if not self.exists():
            return []
        jvm = self.spark._jvm
        entries = self._file_system.listStatus(self._handle)
        paths = getattr(jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(entries)
        listing = getattr(jvm, "org.apache.commons.lang3.ArrayUtils").toString(paths)
        return sorted(re.findall(rf"/({pattern})(?:,|}}$)", listing))

    def stored_bytes(self) -> int:
        return self._file_system.getContentSummary(self._handle).getLength()

    def modified_at(self) -> datetime:
        millis = self._file_system.getFileStatus(self._handle).getModificationTime()
        return datetime.fromtimestamp(millis / 1000, timezone.utc)

    def read_text(self) -> str:
        stream = self._file_system.open(self._handle)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, text: str) -> None:
        """Atomically create a small text file, raising ``FileExistsError`` if it already exists."""
        temp_file = Location(self.spark, f"{self.path}.{uuid.uuid4().hex}")
        stream = self._file_system.create(temp_file._handle, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.exists() or not self._file_system.rename(
            temp_file._handle, self._handle
        ):
            raise FileExistsError(f"{self.path} was written by another job")


def scratch_folder(spark: SparkSession, purpose: str) -> Location:
    """Return a unique, unused location under the cluster's shared checkpoint directory."""
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="monthwise-"))
        root = sc.getCheckpointDir()
    return Location(spark, root) / f"{purpose}-{uuid.uuid4().hex}"


def _store(rows: DataFrame, folder: Location) -> DataFrame:
    rows.write.parquet(folder.path)
    folder._file_system.deleteOnExit(folder._handle)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder.path)


def materialize(rows: DataFrame) -> DataFrame:
    """Write the DataFrame to shared scratch space and read it back, so it is computed only once.

    The result survives executor loss. Unlike ``checkpoint()``, it supports column pruning and gives
    the optimizer accurate size statistics. The files are deleted when the application exits.
    """
    return _store(rows, scratch_folder(rows.sparkSession, "step"))


class Workspace:
    """Context manager that tracks a job's intermediate tables and deletes them on exit.

    The job's result must not depend on these tables, so ``materialize`` it before the block ends.
    """

    def __init__(self) -> None:
        self._tables: list[tuple[DataFrame, Location]] = []

    def __enter__(self) -> Workspace:
        return self

    def __exit__(self, *_: object) -> None:
        self.release(*[table for table, _ in self._tables])

    def store(self, rows: DataFrame) -> DataFrame:
        """Materialize the DataFrame in this workspace and clean up its shuffle files right away."""
        folder = scratch_folder(rows.sparkSession, "step")
        with temporary_settings(rows.sparkSession, _SHUFFLE_CLEANUP_SETTINGS):
            table = _store(rows, folder)
        self._tables.append((table, folder))
        return table

    def release(self, *tables: DataFrame) -> None:
        """Delete tables that are no longer needed, ignoring any not created by ``store``."""
        released_ids = {id(table) for table in tables}
        for table, folder in self._tables:
            if id(table) in released_ids:
                folder._file_system.cancelDeleteOnExit(folder._handle)
                folder._file_system.delete(folder._handle, True)
        self._tables = [
            entry for entry in self._tables if id(entry[0]) not in released_ids
        ]
