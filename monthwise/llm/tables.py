"""Read corpus tables from a data source."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from monthwise.sources.tables import read_raw_table


def read_corpus(
    spark: SparkSession, source: str, table: str = "documents"
) -> DataFrame:
    """Read a raw table: ``documents``, ``labels``, ``benchmark``, ``pages`` or ``conversations``."""
    return read_raw_table(spark, source, table)
