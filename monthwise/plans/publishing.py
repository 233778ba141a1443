"""Versioned report storage: one directory per month, plus an index.

    <root>/2026-03/v00000002/<output>/     Parquet rows of one output
    <root>/2026-03/v00000002/charts/<output>/   its rows as JSON lines, if it is charted
    <root>/index/

A month is published atomically. Republishing writes a new version (an *edition*) and switches to it
on commit, so readers never see a partially written month or stale files from an earlier run. A
*revised* version writes only some outputs and references earlier versions' directories for the rest.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from monthwise.functions.dates import month_label, month_name
from monthwise.operators.presentation import union_tables, write_json_lines
from monthwise.period import MONTH_KEY_PATTERN, Period
from monthwise.runtime.concurrency import parallel_map
from monthwise.runtime.folders import Location
from monthwise.sources.stored import (
    Version,
    begin_version,
    current_version,
    commit_version,
    read_committed_version,
    store,
)
from monthwise.sources.tables import literal_table


def resolve_output_edition(version: Version, name: str) -> str:
    """Return the name of the version whose directory holds the given output of ``version``."""
    return version.notes.get("kept", {}).get(name, version.folder.name)


class Draft:
    """An uncommitted version of one month's report, not yet visible to readers."""

    def __init__(self, folder: Location, base_version: Version | None = None) -> None:
        self.folder = folder
        self.notes = dict(base_version.notes) if base_version else {}
        self._schemas: dict[str, dict] = dict(self.notes.get("outputs", {}))
        self._kept = {
            name: resolve_output_edition(base_version, name) for name in self._schemas
        }

    def __contains__(self, name: str) -> bool:
        return name in self._schemas

    def write(self, name: str, df: DataFrame, *, charted: bool = False) -> DataFrame:
        """Write one output and return a DataFrame that reads it back from storage."""
        path = (self.folder / name).path
        df.write.parquet(path)
        stored_df = df.sparkSession.read.schema(df.schema).parquet(path)
        if charted:
            write_json_lines(stored_df, (self.folder / "charts" / name).path)
        self._schemas[name] = df.schema.jsonValue()
        self._kept.pop(name, None)
        return stored_df

    def finish(self, **metadata) -> None:
        """Commit this draft as the month's current version."""
        metadata |= {"outputs": self._schemas, "kept": self._kept}
        commit_version(self.folder, **self.notes | metadata)


class Reports:
    """The published monthly reports under one root directory."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = Location(spark, root)

    def draft(self, period: Period) -> Draft:
        return Draft(begin_version(self.root / period.key))

    def revise(self, period: Period) -> Draft:
        """Start a draft that carries over every existing output it does not overwrite."""
        return Draft(
            begin_version(self.root / period.key),
            current_version(self.root / period.key),
        )

    def publish(self, period: Period, outputs: Mapping[str, DataFrame]) -> None:
        """Replace the month's report with these outputs. Other months are unaffected."""
        draft = self.draft(period)
        parallel_map(self.spark, lambda name: draft.write(name, outputs[name]), outputs)
        draft.finish()

    def editions(self) -> dict[str, Version]:
        """Return the current version of each month with outputs, keyed by ``YYYY-MM``, oldest first."""
        months = filter(MONTH_KEY_PATTERN.fullmatch, self.root.folders())
        current_versions = {
            month: current_version(self.root / month) for month in months
        }
        return {
            month: version
            for month, version in current_versions.items()
            if version and version.notes["outputs"]
        }

    def read(
        self, period: Period, name: str, version_name: str | None = None
    ) -> DataFrame:
        """Read one of a month's outputs from the current version, or from ``version_name`` if given."""
        folder = self.root / period.key
        version = (
            read_committed_version(folder / version_name)
            if version_name
            else current_version(folder)
        )
        if version is None or name not in version.notes["outputs"]:
            raise FileNotFoundError(f"{name} has not been published for {period.key}")
        return self._rows(period.key, version, name)

    def history(self, name: str) -> DataFrame:
        """Union one output across all months that have it, adding a ``report_month`` column."""
        monthly_dfs = [
            self._rows(month, version, name).select(
                F.lit(month).alias("report_month"), "*"
            )
            for month, version in self.editions().items()
            if name in version.notes["outputs"]
        ]
        if not monthly_dfs:
            raise FileNotFoundError(f"{name} has not been published for any month")
        return union_tables(monthly_dfs)

    def refresh_index(self) -> DataFrame:
        """Rebuild the index from the stored reports, newest month first, and return it."""
        newest_first = reversed(self.editions().items())
        listing_df = literal_table(
            self.spark,
            [
                (
                    list_no,
                    month,
                    *month.split("-"),
                    version.folder.path,
                    version.finished_at,
                )
                for list_no, (month, version) in enumerate(newest_first, start=1)
            ],
            "list_no int, report_month string, year string, month string, "
            "location string, modified_at timestamp",
        )
        index_df = listing_df.select(
            *listing_df.columns[:4],
            month_name("report_month").alias("month_name"),
            month_label("report_month").alias("label"),
            "location",
            "modified_at",
        )
        return store(index_df.orderBy("list_no"), (self.root / "index").path)

    def _rows(self, month: str, version: Version, name: str) -> DataFrame:
        schema = StructType.fromJson(version.notes["outputs"][name])
        folder = self.root / month / resolve_output_edition(version, name) / name
        return self.spark.read.schema(schema).parquet(folder.path)
