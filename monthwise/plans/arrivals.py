"""Change detection for input tables since their last ingestion.

A *watermark* is a short string that records ingestion progress. For an append-only table it is the
highest sequence value, and for a manually maintained table it is a digest of the full content.
"""

from __future__ import annotations

from collections.abc import Collection, Mapping
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from monthwise.functions.dates import parse_timestamp, may_be_in_months
from monthwise.metrics.loads import DATE_COLUMN_BY_TABLE
from monthwise.operators.presentation import row_to_json
from monthwise.period import DateRange, in_any_date_range


@dataclass(frozen=True)
class TableChanges:
    """A table's new watermark and the daily counts of rows added since the previous one."""

    mark: str | None
    by_day: Mapping[date, int]

    def within(self, date_range: DateRange) -> int:
        return sum(
            count
            for day, count in self.by_day.items()
            if date_range.start <= day <= date_range.end
        )


@dataclass(frozen=True)
class DailyChecksums:
    """A table's row count and sum of row hashes for each day."""

    by_day: Mapping[date, tuple[int, int]]

    def digest(self, date_range: DateRange) -> str:
        """Return a digest that changes when a row in the range is inserted, updated or deleted."""
        checksums = [
            checksum
            for day, checksum in self.by_day.items()
            if date_range.start <= day <= date_range.end
        ]
        return f"{sum(row_count for row_count, _ in checksums)}:{sum(hash_sum for _, hash_sum in checksums)}"


def _checksum_aggregates(df: DataFrame) -> tuple[Column, Column]:
    return F.count("*"), F.sum(F.xxhash64(row_to_json(df)).cast("decimal(38,0)"))


@dataclass(frozen=True)
class Feed:
    """An append-only table with a date column (``dated_by``) and a watermark column (``sequence``)."""

    dated_by: str
    sequence: str = "loaded_at"
    sequence_type: str = "timestamp_ntz"

    def up_to(self, watermark: str | None) -> Column:
        """Return a predicate for rows at or before the watermark. It is pushed down to the scan."""
        if watermark is None:
            return F.lit(False)
        return F.col(self.sequence) <= F.lit(watermark).cast(self.sequence_type)

    def day(self) -> Column:
        return F.to_date(self.dated_by)

    def near(self, date_ranges: Collection[DateRange]) -> Column:
        """Return a cheap pre-filter that keeps at least every row in the date ranges."""
        return in_any_date_range(self.dated_by, date_ranges)

    def arrivals(
        self, df: DataFrame, watermark: str | None, date_range: DateRange
    ) -> TableChanges:
        """Count new rows in one scan, returning at most one count per day of ``date_range``."""
        max_sequence = F.max(self.sequence)
        daily_stats = (
            df.filter(~self.up_to(watermark))
            .groupBy(
                F.when(
                    self.day().between(date_range.start, date_range.end), self.day()
                ).alias("day")
            )
            .agg(
                F.count("*").alias("n"),
                F.struct(max_sequence, max_sequence.cast("string")).alias("latest"),
            )
            .collect()
        )
        _, new_watermark = max(
            (row.latest for row in daily_stats), default=(None, watermark)
        )
        return TableChanges(
            new_watermark, {row.day: row.n for row in daily_stats if row.day}
        )

    def contents(
        self, df: DataFrame, watermark: str | None, date_range: DateRange
    ) -> DailyChecksums:
        """Checksum the range's rows up to the watermark in one scan, collecting one row per day."""
        predicate = (
            self.up_to(watermark)
            & self.near([date_range])
            & self.day().between(date_range.start, date_range.end)
        )
        daily_stats = (
            df.filter(predicate)
            .groupBy(self.day())
            .agg(*_checksum_aggregates(df))
            .collect()
        )
        return DailyChecksums(
            {
                day: (row_count, int(hash_sum))
                for day, row_count, hash_sum in daily_stats
            }
        )


class SheetFeed(Feed):
    """A feed whose dates are stored as strings."""

    def day(self) -> Column:
        return F.to_date(parse_timestamp(self.dated_by))

    def near(self, date_ranges: Collection[DateRange]) -> Column:
        return may_be_in_months(self.dated_by, DateRange.covering_all(date_ranges))


# Append-only tables. All other tables are treated as manually maintained.
FEEDS = {
    table: Feed(date_column) for table, date_column in DATE_COLUMN_BY_TABLE.items()
} | {"survey_responses": SheetFeed("start_date", "row_seq", "bigint")}


def compute_content_digest(df: DataFrame) -> str:
    """Return a digest that changes with any value but is independent of row order."""
    row_count, hash_sum = df.agg(*_checksum_aggregates(df)).first()
    return f"{row_count}:{hash_sum or 0}"


def detect_changes(
    table: str, df: DataFrame, watermark: str | None, date_range: DateRange
) -> TableChanges:
    """Detect changes to the named table. Manually maintained tables have no daily counts."""
    if table in FEEDS:
        return FEEDS[table].arrivals(df, watermark, date_range)
    return TableChanges(compute_content_digest(df), {})
