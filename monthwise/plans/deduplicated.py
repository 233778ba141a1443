"""A variant of the report built from deduplicated inputs, stored alongside the standard one."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from monthwise.metrics.experience import current_tickets
from monthwise.operators.ordering import get_latest_rows
from monthwise.period import Period
from monthwise.plans.exports import RESPONSE_KEY
from monthwise.plans.publishing import Reports
from monthwise.plans.report import Card, publish_report
from monthwise.runtime.concurrency import parallel_map
from monthwise.runtime.folders import Workspace
from monthwise.sources.tables import literal_table

DROPPED_ROWS = "dropped_rows"


def deduplicate_table(table: str, df: DataFrame) -> DataFrame:
    """Remove redelivered rows from an input table.

    Tickets keep their current version, and survey responses with an ID keep the row with the highest
    ``row_seq``. In other tables, rows that differ only in ``loaded_at`` are merged, keeping the
    earliest timestamp. All three rules reduce heavily duplicated rows before the shuffle.
    """
    if table == "support_tickets":
        return current_tickets(df)
    if table == "survey_responses":
        if "response_id" not in df.columns:
            return df
        has_id = F.coalesce(F.col("response_id") != "", F.lit(False))
        return get_latest_rows(df.filter(has_id), RESPONSE_KEY, ["row_seq"]).union(
            df.filter(~has_id)
        )
    key_columns = [name for name in df.columns if name != "loaded_at"]
    if key_columns == df.columns:
        return df.distinct()
    return (
        df.groupBy(*key_columns)
        .agg(F.min("loaded_at").alias("loaded_at"))
        .select(*df.columns)
    )


def get_deduplicated_reports(base_reports: Reports) -> Reports:
    """Return the store for deduplicated reports, nested under the base store's root."""
    return Reports(base_reports.spark, (base_reports.root / "deduplicated").path)


def publish_deduplicated(
    base_reports: Reports,
    tables: Mapping[str, DataFrame],
    period: Period,
    cards: Sequence[Card],
) -> DataFrame:
    """Publish a month's cards from deduplicated tables, and return the table of contents.

    Tables are deduplicated in full, since a later version of a row may fall in another month. The
    month's ``dropped_rows`` output records each table's input and dropped row counts.
    """
    spark = base_reports.spark
    with Workspace() as workspace:
        deduplicated = {
            name: workspace.store(deduplicate_table(name, df))
            for name, df in tables.items()
        }

        def count_dropped_rows(name: str) -> tuple[str, int, int]:
            input_count = tables[name].count()
            return name, input_count, input_count - deduplicated[name].count()

        schema = "source string, row_count bigint, dropped_rows bigint"
        extra_outputs = {
            DROPPED_ROWS: literal_table(
                spark, parallel_map(spark, count_dropped_rows, tables), schema
            )
        }
        return publish_report(
            get_deduplicated_reports(base_reports),
            deduplicated,
            period,
            cards,
            **extra_outputs,
        )
