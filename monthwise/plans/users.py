"""User-level fact table for drilling down from any metric to the underlying users."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from monthwise.metrics.audits import AUDITED_COLUMNS
from monthwise.metrics.users import (
    reconcile_row_counts,
    user_activity,
    user_month_facts,
)
from monthwise.period import Period
from monthwise.runtime.concurrency import parallel_map
from monthwise.runtime.folders import Workspace
from monthwise.runtime.tasks import small_tasks
from monthwise.sources.stored import StoredTable, sharded_table


class UserFacts:
    """Stores ``facts`` per user and month, and a source row count reconciliation in ``accounts``."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        shard_key = F.coalesce("month", F.lit("undated"))
        self.facts = sharded_table(spark, f"{path}/facts", shard_key)
        self.accounts = sharded_table(spark, f"{path}/accounts", shard_key)

    def build(
        self, tables: Mapping[str, DataFrame], period: Period | None = None
    ) -> None:
        """Rebuild all months, or only ``period`` without reading or overwriting other months."""
        with Workspace() as workspace, small_tasks(
            [tables[name] for name in AUDITED_COLUMNS]
        ):
            activity = workspace.store(
                user_activity(tables, period.days if period else None)
            )
            outputs = {
                self.facts: user_month_facts(activity),
                self.accounts: reconcile_row_counts(activity),
            }

            def write_table(table: StoredTable) -> None:
                if period:
                    table.append(outputs[table], replacing=[period.key])
                else:
                    table.replace(outputs[table])

            parallel_map(activity.sparkSession, write_table, outputs)
