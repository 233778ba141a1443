"""Valid survey responses partitioned by month, so that a card reads only the months it needs.

The source stores dates as strings, which prevents data skipping. Here each response is validated
and parsed once, at load time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from monthwise.functions.dates import month_key, month_start
from monthwise.metrics.responses import (
    CleanedResponses,
    filter_completed_responses,
    is_configured,
)
from monthwise.operators.presentation import union_tables
from monthwise.period import DateRange
from monthwise.runtime.folders import Workspace
from monthwise.runtime.sizing import broadcast_if_small
from monthwise.sources.stored import sharded_table


class CleanResponseStore:
    """Valid responses, deduplicated by ``row_seq``. Pass ``responses`` to any survey metric."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._month = month_key(month_start("started_at"))
        self.table = sharded_table(spark, path, self._month)
        self.responses = CleanedResponses(self._during)

    def _during(self, date_range: DateRange | None) -> DataFrame:
        return self.table.read(
            None if date_range is None else [month.key for month in date_range.months]
        )

    def load(self, responses: DataFrame, specs: DataFrame) -> None:
        """Atomically append the valid responses from a batch of source rows.

        Batches may overlap, repeat, arrive out of order and add answer columns. Only the stored
        ``row_seq`` values in the batch's months and sequence range are read, and existing data is
        never rewritten. Unconfigured surveys are skipped; reload their rows once they are configured.
        """
        configured_surveys = broadcast_if_small(
            specs.filter(is_configured()).select("survey")
        )
        with Workspace() as workspace:
            valid_df = workspace.store(
                filter_completed_responses(responses).join(
                    configured_surveys, "survey", "semi"
                )
            )
            bounds_exprs = (
                F.collect_set(self._month),
                F.min("row_seq"),
                F.max("row_seq"),
            )
            months, min_seq, max_seq = valid_df.agg(*bounds_exprs).first()
            self.table.create_if_absent(valid_df.schema)
            existing_df = self.table.read(months).filter(
                F.col("row_seq").between(min_seq, max_seq)
            )
            if not existing_df.isEmpty():
                valid_df = workspace.store(
                    valid_df.join(existing_df.select("row_seq"), "row_seq", "anti")
                )
            if not valid_df.isEmpty():
                self.table.append(union_tables([existing_df.limit(0), valid_df]))
