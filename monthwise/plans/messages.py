"""Jobs that maintain cleaned tables derived from the message event log."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from monthwise.functions.dates import month_start
from monthwise.metrics.campaigns import STAGES, Stages, get_stage_events
from monthwise.operators.presentation import union_tables
from monthwise.runtime.concurrency import run_concurrently
from monthwise.sources.stored import StoredTable

REQUIRED_COLUMNS = ("campaign_id", "user_id", "event_date", "event_type")
RECIPIENT_KEY = ("campaign_id", "user_id")


def _rejection_reason() -> Column:
    """Return the reason a row fails validation, or null if it is valid."""
    return F.coalesce(
        *[F.when(F.col(name).isNull(), f"no_{name}") for name in REQUIRED_COLUMNS]
    )


def _split_valid_and_rejected(events: DataFrame) -> tuple[DataFrame, DataFrame]:
    reason = _rejection_reason()
    # Identical rows come from the same batch. Numbering them preserves every copy while keeping
    # the merge idempotent.
    rejected_df = (
        events.filter(reason.isNotNull())
        .groupBy(*events.columns, reason.alias("reason"))
        .count()
        .withColumn("copy_no", F.explode(F.sequence(F.lit(1), "count")))
        .drop("count")
    )
    return events.filter(reason.isNull()), rejected_df


def _deduplicate_events(events: DataFrame) -> DataFrame:
    key_columns = [name for name in events.columns if name != "loaded_at"]
    return events.groupBy(*key_columns).agg(F.min("loaded_at").alias("loaded_at"))


class CleanEventLog:
    """Deduplicated ``events`` partitioned by day, and ``rejected`` rows with a rejection reason."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.events = StoredTable(
            spark, f"{path}/events", _deduplicate_events, F.col("event_date")
        )
        self.rejected = StoredTable(
            spark,
            f"{path}/rejected",
            lambda df: df.distinct(),
            month_start("loaded_at"),
        )

    def replace(self, raw_events: DataFrame) -> None:
        """Rebuild both tables from the full raw log."""
        valid_df, rejected_df = _split_valid_and_rejected(raw_events)
        run_concurrently(
            raw_events.sparkSession,
            lambda: self.events.replace(_deduplicate_events(valid_df)),
            lambda: self.rejected.replace(rejected_df),
        )

    def merge(self, batch_df: DataFrame) -> None:
        """Merge a batch idempotently, writing only the batch's own rows."""
        valid_df, rejected_df = _split_valid_and_rejected(batch_df)
        run_concurrently(
            batch_df.sparkSession,
            lambda: self.events.merge(valid_df),
            lambda: self.rejected.merge(rejected_df),
        )


def load_message_events(events: DataFrame, output_path: str) -> DataFrame:
    """Store the full log as a :class:`CleanEventLog` and return a daily row count reconciliation."""
    event_log = CleanEventLog(events.sparkSession, output_path)
    event_log.replace(events)
    dfs_to_count = {
        "input_rows": events,
        "rejected_rows": event_log.rejected.read(),
        "stored_rows": event_log.events.read(),
    }
    duplicate_count = (
        F.col("input_rows") - F.col("rejected_rows") - F.col("stored_rows")
    )
    return (
        union_tables(
            [
                df.select("event_date", F.lit(1).alias(name))
                for name, df in dfs_to_count.items()
            ]
        )
        .groupBy("event_date")
        .agg(*[F.count(name).alias(name) for name in dfs_to_count])
        .withColumn("repeated_rows", duplicate_count)
        .select(
            "event_date", "input_rows", "rejected_rows", "repeated_rows", "stored_rows"
        )
    )


class RecipientStates:
    """Each user's funnel progress per campaign, updated incrementally from batches of events."""

    def __init__(self, spark: SparkSession, path: str, stages: Stages = STAGES) -> None:
        self._stages = stages
        self._dates = {f"first_{stage}": (stage, F.min) for stage in stages}
        self._dates["last_opened"] = ("opened", F.max)
        self.table = StoredTable(spark, path, self._combine)

    def _combine(self, df: DataFrame) -> DataFrame:
        aggregates = [
            agg_func(name).alias(name) for name, (_, agg_func) in self._dates.items()
        ]
        return df.groupBy(*RECIPIENT_KEY).agg(*aggregates)

    def merge(self, events: DataFrame, campaigns: DataFrame) -> None:
        """Merge a batch of events. Batches may arrive out of order or more than once."""
        date_columns = [
            F.when(F.col(stage), F.col("event_date")).alias(name)
            for name, (stage, _) in self._dates.items()
        ]
        batch_df = get_stage_events(events, campaigns, stages=self._stages)
        self.table.merge(batch_df.select(*RECIPIENT_KEY, *date_columns))
