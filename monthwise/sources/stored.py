"""Versioned outputs with atomic commits: write a new folder, then add its manifest.

Readers use the latest committed version, so a job that fails midway leaves the previous output
current. Nothing is overwritten or deleted. Each output supports one writer at a time.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from monthwise.runtime.concurrency import parallel_map
from monthwise.runtime.folders import Location
from monthwise.runtime.sizing import is_small
from monthwise.sources.tables import literal_table

MANIFEST = "_manifest.json"
_VERSION_PATTERN = "v[0-9]{8}"
_SHARD = "shard"


@dataclass(frozen=True)
class Version:
    """A committed version folder and its manifest metadata (``notes``)."""

    folder: Location
    notes: dict

    @property
    def finished_at(self) -> datetime:
        return (self.folder / MANIFEST).modified_at()


def _list_version_names(root: Location) -> list[str]:
    return root.names_matching(_VERSION_PATTERN)


def _next_version_name(name: str) -> str:
    return f"v{int(name[1:]) + 1:08d}"


def read_committed_version(folder: Location) -> Version | None:
    """Return the version in ``folder``, or None if it has not been committed."""
    manifest = folder / MANIFEST
    return (
        Version(folder, json.loads(manifest.read_text())) if manifest.exists() else None
    )


def current_version(root: Location) -> Version | None:
    """Return the latest committed version under ``root``, if any."""
    versions = (
        read_committed_version(root / name)
        for name in reversed(_list_version_names(root))
    )
    return next(filter(None, versions), None)


def begin_version(root: Location) -> Location:
    """Return the folder for the next version, never reusing one left by an interrupted job."""
    return root / _next_version_name(max(_list_version_names(root), default="v0"))


def commit_version(folder: Location, **metadata) -> None:
    """Commit a fully written folder as the current version by writing its manifest."""
    (folder / MANIFEST).create_text(json.dumps(metadata, indent=1))


class StoredTable:
    """A versioned Parquet table that supports replace and merge alongside concurrent reads.

    The table is merge-on-read: each merge writes only the incoming batch, as a new LSM-style *run*.
    Reads apply ``combine``, which must reduce any mix of old and new rows to the rows to keep. Once
    the total size of newer runs reaches that of an older run, they are compacted together. Both
    the number of runs and the write amplification are therefore logarithmic.

    With ``shard_by``, each run is partitioned by that expression, which must produce
    low-cardinality, non-null values that are safe as folder names, such as dates.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        combine: Callable[[DataFrame], DataFrame] | None = None,
        shard_by: Column | None = None,
    ) -> None:
        self.spark = spark
        self.root = Location(spark, path)
        self._combine = combine
        self._shard_by = None if shard_by is None else shard_by.cast("string")
        self._written: Version | None = None

    def create_if_absent(self, schema: StructType) -> None:
        """Create an empty table with the given schema if none exists."""
        if self._current() is None:
            self._finish(self._next_folder(), schema, [], None)

    def read(self, shards: Collection[str] | None = None) -> DataFrame:
        """Read the current version, optionally restricted to the given shards."""
        version = self._current()
        if version is None:
            raise FileNotFoundError(f"no table has been stored at {self.root.path}")
        return self._rows(version, version.notes["runs"], shards)

    def replace(self, df: DataFrame) -> DataFrame:
        """Replace the table's contents with ``df`` and return the data read back from storage."""
        version = self._add_run(df, [], None)
        return self._rows(version, version.notes["runs"])

    def merge(self, batch_df: DataFrame, batch_id: int | None = None) -> None:
        """Merge a batch into the table, compacting runs if needed.

        A batch with the last merged ``batch_id`` is skipped, so streaming retries are idempotent.
        """
        version = self._current()
        metadata = version.notes if version else {"runs": [], "batch_id": None}
        if batch_id is not None and batch_id == metadata["batch_id"]:
            # The streaming query's state only advances if the batch is evaluated.
            batch_df.write.format("noop").mode("append").save()
            return
        version = self._add_run(self._combined(batch_df), metadata["runs"], batch_id)
        run_sizes = [run["bytes"] for run in version.notes["runs"]]
        compaction_candidates = [
            i
            for i, size in enumerate(run_sizes[:-1])
            if sum(run_sizes[i + 1 :]) >= size
        ]
        if compaction_candidates:
            self._compact(version, compaction_candidates[0])

    def append(self, df: DataFrame, replacing: Collection[str] = ()) -> None:
        """Atomically append rows and drop the ``replacing`` shards, without rewriting the others."""
        version = self._current()
        replaced_parts = {f"{_SHARD}={shard}" for shard in replacing}
        runs = [
            run
            | {"parts": [part for part in run["parts"] if part not in replaced_parts]}
            for run in (version.notes["runs"] if version else [])
        ]
        self._add_run(df, [run for run in runs if run["parts"]], None)

    def compact(self) -> None:
        """Rewrite the table as a single run, which can be read without ``combine``."""
        version = self._current()
        if version and len(version.notes["runs"]) > 1:
            self._compact(version, 0)

    def superseded(self) -> list[str]:
        """List older folders unreferenced by the current version, for a retention job to expire."""
        version = self._current()
        if version is None:
            return []
        referenced_names = {run["name"] for run in version.notes["runs"]}
        older_names = [
            name
            for name in _list_version_names(self.root)
            if name < version.folder.name
        ]
        return [
            (self.root / name).path
            for name in older_names
            if name not in referenced_names
        ]

    def _wrote_last(self) -> bool:
        """Check, without a directory listing, that no version was started after this writer's last."""
        last_commit = self._written
        return (
            last_commit is not None
            and not (self.root / _next_version_name(last_commit.folder.name)).exists()
        )

    def _current(self) -> Version | None:
        return self._written if self._wrote_last() else current_version(self.root)

    def _next_folder(self) -> Location:
        if self._wrote_last():
            return self.root / _next_version_name(self._written.folder.name)
        return begin_version(self.root)

    def _combined(self, df: DataFrame) -> DataFrame:
        if self._combine is None:
            raise ValueError(
                f"{self.root.path} is merged from loads; open it with their combine"
            )
        return self._combine(df)

    def _rows(
        self,
        version: Version,
        runs: Sequence[dict],
        shards: Collection[str] | None = None,
    ) -> DataFrame:
        schema = StructType.fromJson(version.notes["schema"])
        paths = [
            (self.root / run["name"] / part).path
            for run in runs
            for part in run["parts"]
            if shards is None or part.removeprefix(f"{_SHARD}=") in shards
        ]
        if not paths:
            return literal_table(self.spark, [], schema)
        df = self.spark.read.schema(schema).parquet(*paths)
        return df if len(runs) == 1 else self._combined(df)

    def _compact(self, version: Version, start_index: int) -> None:
        runs = version.notes["runs"]
        self._add_run(
            self._rows(version, runs[start_index:]),
            runs[:start_index],
            version.notes["batch_id"],
        )

    def _sharded(self, df: DataFrame) -> DataFrame:
        """Repartition by shard to avoid small files while still writing large shards in parallel."""
        df = df.withColumn(_SHARD, self._shard_by)
        if is_small(df):
            return df.repartition(self.spark.sparkContext.defaultParallelism, _SHARD)
        return df.hint("rebalance", _SHARD)

    def _add_run(
        self, df: DataFrame, retained_runs: Sequence[dict], batch_id: int | None
    ) -> Version:
        folder = self._next_folder()
        if self._shard_by is None:
            df.write.parquet(folder.path)
            parts = [""]
        else:
            self._sharded(df).write.partitionBy(_SHARD).parquet(folder.path)
            parts = [name for name in folder.folders() if name.startswith(f"{_SHARD}=")]
        run = {"name": folder.name, "bytes": folder.stored_bytes(), "parts": parts}
        return self._finish(folder, df.schema, [*retained_runs, run], batch_id)

    def _finish(
        self,
        folder: Location,
        schema: StructType,
        runs: list[dict],
        batch_id: int | None,
    ) -> Version:
        metadata = {"schema": schema.jsonValue(), "runs": runs, "batch_id": batch_id}
        commit_version(folder, **metadata)
        self._written = Version(folder, metadata)
        return self._written


def sharded_table(spark: SparkSession, path: str, shard_by: Column) -> StoredTable:
    """Return a partitioned table for use with ``append``, whose rows are read back unmerged."""
    return StoredTable(spark, path, lambda df: df, shard_by)


def store(df: DataFrame, path: str) -> DataFrame:
    """Replace the table at ``path`` with ``df`` and return the data read back from storage."""
    return StoredTable(df.sparkSession, path).replace(df)


def store_all(output_path: str, **tables: DataFrame) -> dict[str, DataFrame]:
    """Write the tables to ``<output_path>/<name>`` in parallel and return the stored DataFrames."""
    spark = next(iter(tables.values())).sparkSession
    stored_dfs = parallel_map(
        spark, lambda name: store(tables[name], f"{output_path}/{name}"), tables
    )
    return dict(zip(tables, stored_dfs))
