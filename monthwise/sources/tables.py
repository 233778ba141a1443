"""Input table schemas and readers.

A *source* is either a folder containing one ``<table>.parquet`` per table, or
``catalog:<namespace>`` for tables registered in the Spark catalog. Python callers can also pass a
mapping of table names to DataFrames.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructField, StructType, TimestampNTZType

from monthwise.functions.columns import verbatim
from monthwise.functions.dates import to_utc_ntz
from monthwise.runtime.concurrency import parallel_map

CATALOG_PREFIX = "catalog:"

Source = str | Mapping[str, DataFrame]

SCHEMAS = {
    "message_events": {
        "event_id": "bigint",
        "campaign_id": "bigint",
        "user_id": "string",
        "event_date": "date",
        "event_type": "string",
        "loaded_at": "timestamp_ntz",
    },
    "campaigns": {
        "campaign_id": "bigint",
        "flow": "string",
        "country": "string",
        "channel": "string",
    },
    "page_tracks": {
        "track_id": "bigint",
        "usr": "struct<user_id:string,device_id:string>",
        "ds": "date",
        "path": "string",
        "event_data": "string",
        "tracked_at": "timestamp_ntz",
        "loaded_at": "timestamp_ntz",
    },
    "payment_transactions": {
        "transaction_id": "bigint",
        "user_id": "string",
        "created_at": "timestamp_ntz",
        "amount": "decimal(18,2)",
        "category": "string",
        "loaded_at": "timestamp_ntz",
    },
    "support_tickets": {
        "ticket_id": "bigint",
        "user_id": "string",
        "created_at": "timestamp_ntz",
        "reason": "string",
        "resolution_time_hours": "double",
        "loaded_at": "timestamp_ntz",
    },
    "nps_responses": {
        "nps_id": "bigint",
        "user_id": "string",
        "response_date": "timestamp_ntz",
        "score": "bigint",
        "loaded_at": "timestamp_ntz",
    },
    "survey_specs": {
        "survey": "string",
        "survey_name": "string",
        "sheet_tab": "string",
        "effort_column": "string",
        "doubts_column": "string",
        "doubts_type": "string",
        "other_column": "string",
        "awareness_column": "string",
        "display_order": "int",
    },
    "survey_responses": {
        "row_seq": "bigint",
        "survey": "string",
        "response_id": "string",
        "start_date": "string",
        "status": "string",
        "finished": "string",
        "duration_seconds": "string",
        "q1": "string",
        "q2": "string",
        "q2_6_text": "string",
        "q3": "string",
        "coded_theme": "string",
    },
    "survey_export_files": {
        "file_id": "bigint",
        "survey": "string",
        "file_name": "string",
        "exported_at": "timestamp_ntz",
        "file_bytes": "binary",
    },
    "survey_catalog_pages": {"page_offset": "bigint", "body": "string"},
    "survey_definitions": {"survey_id": "string", "body": "string"},
    "theme_replies": {
        "reply_id": "bigint",
        "survey": "string",
        "report_month": "string",
        "mentions_sent": "int",
        "reply_text": "string",
    },
}

# Spreadsheet layouts vary, so survey responses require only these columns. Other tables require
# every declared column.
_REQUIRED_COLUMNS = {"survey_responses": ("row_seq", "survey", "start_date")}


def declared_schema(table: str, columns: Iterable[str] | None = None) -> str:
    """Return the table's schema as a DDL string, optionally restricted to ``columns``."""
    column_types = SCHEMAS[table]
    return ", ".join(f"{name} {column_types[name]}" for name in columns or column_types)


def table_path(source: str, table: str) -> str:
    """Return a table's path within a folder source. It may be a single file or a directory."""
    return f"{source}/{table}.parquet"


def read_raw_table(spark: SparkSession, source: Source, table: str) -> DataFrame:
    """Read any table from a source without validating or casting its schema."""
    if isinstance(source, Mapping):
        return source[table]
    if source.startswith(CATALOG_PREFIX):
        return spark.table(f"{source.removeprefix(CATALOG_PREFIX)}.{table}")
    return spark.read.parquet(table_path(source, table))


def _normalize_timestamps(df: DataFrame, source: Source, table: str) -> DataFrame:
    """Normalize time-zone-aware timestamps to UTC, preserving predicate pushdown where possible."""
    spark = df.sparkSession
    ltz_columns = [name for name, dtype in df.dtypes if dtype == "timestamp"]
    if not ltz_columns or spark.conf.get("spark.sql.session.timeZone") in (
        "UTC",
        "Etc/UTC",
    ):
        return df
    if isinstance(source, Mapping) or source.startswith(CATALOG_PREFIX):
        return df.withColumns(
            {name: to_utc_ntz(verbatim(name)) for name in ltz_columns}
        )
    # Parquet stores instants in UTC, so they can be read directly as TIMESTAMP_NTZ.
    ntz_fields = {name: StructField(name, TimestampNTZType()) for name in ltz_columns}
    schema = StructType([ntz_fields.get(field.name, field) for field in df.schema])
    return spark.read.schema(schema).parquet(table_path(source, table))


def read_table(spark: SparkSession, source: Source, table: str) -> DataFrame:
    """Read an input table and conform it to its declared schema.

    Required columns are validated first, because Parquet would read a missing column as nulls and
    silently produce empty metrics. Survey responses also retain any extra string columns, which
    hold the answers to additional questions.
    """
    raw_df = read_raw_table(spark, source, table)
    declared_types = SCHEMAS[table]
    if raw_df.dtypes == list(declared_types.items()):
        return raw_df

    actual_columns = {name.lower() for name in raw_df.columns}
    missing_columns = [
        name
        for name in _REQUIRED_COLUMNS.get(table, declared_types)
        if name not in actual_columns
    ]
    if missing_columns:
        raise ValueError(
            f"table {table} lacks the column(s) {', '.join(missing_columns)}"
        )
    schema = StructType.fromDDL(
        declared_schema(table, [c for c in declared_types if c in actual_columns])
    )
    for name, dtype in raw_df.dtypes:
        if (
            table == "survey_responses"
            and dtype == "string"
            and name.lower() not in declared_types
        ):
            schema.add(name, dtype)
    return _normalize_timestamps(raw_df, source, table).to(schema)


def read_tables(spark: SparkSession, source: Source, *tables: str) -> list[DataFrame]:
    """Read several input tables, listing their files in parallel. Results follow argument order."""
    return parallel_map(spark, lambda table: read_table(spark, source, table), tables)


def read_tables_by_name(
    spark: SparkSession, source: Source, *tables: str
) -> dict[str, DataFrame]:
    """Read each distinct input table once and return the DataFrames keyed by name."""
    unique_names = list(dict.fromkeys(tables))
    return dict(zip(unique_names, read_tables(spark, source, *unique_names)))


def read_stream(
    spark: SparkSession,
    landing_path: str,
    table: str,
    files_per_batch: int = 10_000,
    file_glob: str = "*",
) -> DataFrame:
    """Stream the Parquet files in a landing folder whose names match ``file_glob``."""
    return (
        spark.readStream.schema(declared_schema(table))
        .option("maxFilesPerTrigger", files_per_batch)
        .option("pathGlobFilter", file_glob)
        # By default, Spark ignores files more than a week older than the newest file it has seen.
        .option("maxFileAge", "36500d")
        .parquet(landing_path)
        .select(*SCHEMAS[table])
    )


def literal_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: str | StructType
) -> DataFrame:
    """Create a small DataFrame whose rows are embedded in the plan, avoiding Python workers."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )
