"""Helpers for building small tables and comparing results."""

import io
import math
import zipfile
from collections import Counter
from pathlib import Path

import duckdb

from monthwise.sources.tables import SCHEMAS, declared_schema, literal_table

DUCKDB_TYPES = {
    "BIGINT": "bigint",
    "BOOLEAN": "boolean",
    "DATE": "date",
    "DECIMAL(38,2)": "decimal(38,2)",
    "DOUBLE": "double",
    "INTEGER": "int",
    "TIMESTAMP": "timestamp_ntz",
    "VARCHAR": "string",
}


def table(spark, name, records, **defaults):
    """Build an input table from dicts. Missing columns fall back to ``defaults``, then to null."""
    records = [defaults | record for record in records]
    assert {column for record in records for column in record} <= SCHEMAS[name].keys()
    values = [[record.get(column) for column in SCHEMAS[name]] for record in records]
    return literal_table(spark, values, declared_schema(name))


def make_zip_archive(*members, method=zipfile.ZIP_DEFLATED):
    """Return the bytes of a ZIP archive containing the ``(name, content)`` members."""
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", method) as archive:
        for name, content in members:
            archive.writestr(name, content)
    return buffer.getvalue()


def evaluate_column_function(spark, column_fn, values, data_type="string"):
    """Apply a column function to the values and return the results in input order."""
    input_df = literal_table(
        spark, list(enumerate(values)), f"place int, value {data_type}"
    )
    return [
        result
        for _, result in sorted(input_df.select("place", column_fn("value")).collect())
    ]


def rows(df, *columns):
    """Collect a DataFrame, or the given columns, as sorted tuples with nulls first."""
    collected = [
        tuple(row) for row in (df.select(*columns) if columns else df).collect()
    ]
    return sorted(
        collected, key=lambda row: [(value is not None, value) for value in row]
    )


def physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def connect_duckdb(source):
    """Return an in-process DuckDB connection with a view for each table in the source."""
    connection = duckdb.connect()
    for name in SCHEMAS:
        path = Path(source) / f"{name}.parquet"
        if path.exists():
            file_pattern = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {name} AS FROM '{file_pattern}'")
    return connection


def _normalize_row(row):
    def normalize_value(value):
        if isinstance(value, float):
            return "NaN" if math.isnan(value) else float(f"{value:.13g}")
        return value

    return tuple(map(normalize_value, row))


def assert_same_rows(actual, expected):
    """Assert that the rows are equal as multisets, comparing doubles to 13 significant digits."""
    actual = Counter(map(_normalize_row, actual))
    expected = Counter(map(_normalize_row, expected))
    extra = list(actual - expected)
    missing = list(expected - actual)
    assert not extra and not missing, f"unexpected {extra[:5]}\nmissing {missing[:5]}"


def assert_matches_sql(df, query, source):
    """Assert that the DataFrame has the same columns, types and rows as a DuckDB query.

    ``source`` is either a source path or an open connection.
    """
    connection = connect_duckdb(source) if isinstance(source, str) else source
    expected = connection.sql(query)
    spark_types = [
        DUCKDB_TYPES[str(duckdb_type).replace(" ", "")]
        for duckdb_type in expected.types
    ]
    assert df.dtypes == list(zip(expected.columns, spark_types))
    assert_same_rows(df.collect(), expected.fetchall())
