"""Custom metrics defined by analysts as SQL statements or Python functions."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from monthwise.operators.presentation import union_titled_blocks
from monthwise.period import Period
from monthwise.sources.tables import CATALOG_PREFIX, Source, read_table

# Takes the session, source and period. Returns a DataFrame or (title, DataFrame) pairs.
Metric = Callable[
    [SparkSession, str, Period], DataFrame | Sequence[tuple[str, DataFrame]]
]


def run_metric(
    spark: SparkSession, source: str, period: Period, metric: Metric
) -> DataFrame:
    """Run a metric and return one DataFrame, unioning titled blocks with their number and title."""
    result = metric(spark, source, period)
    return result if isinstance(result, DataFrame) else union_titled_blocks(result)


def resolve_source_namespace(
    spark: SparkSession, source: Source, tables: Sequence[str]
) -> str:
    """Return a source's SQL namespace, registering non-catalog tables as global temp views."""
    if isinstance(source, str) and source.startswith(CATALOG_PREFIX):
        return source.removeprefix(CATALOG_PREFIX)
    for table in tables:
        read_table(spark, source, table).createOrReplaceGlobalTempView(table)
    return spark.conf.get("spark.sql.globalTempDatabase")


def run_statement(
    spark: SparkSession, statement: str, year: int, month: int, namespace: str
) -> DataFrame:
    """Run an analyst's SQL statement for one month.

    The statement may use ``:year``, ``:month``, ``:start_date``, ``:end_date``, ``:prev_start_date``
    and ``:prev_end_date``, and references tables as ``IDENTIFIER(:namespace || '.table')``. Spark
    binds the values as parameters, which prevents SQL injection.
    """
    return spark.sql(
        statement, args=Period(year, month).parameters() | {"namespace": namespace}
    )


def make_sql_metric(statement: str, tables: Sequence[str]) -> Metric:
    """Wrap a SQL statement over the named tables as a metric that can be used as a report card."""

    def metric(spark: SparkSession, source: str, period: Period) -> DataFrame:
        namespace = resolve_source_namespace(spark, source, tables)
        return run_statement(spark, statement, period.year, period.month, namespace)

    return metric
