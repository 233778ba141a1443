"""Reshape and format results for tables and charts."""

from __future__ import annotations

import re
from collections.abc import Collection, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, FractionalType, NumericType

from monthwise.functions.columns import verbatim

MISSING_PLACEHOLDER = "-"
DISPLAY_DECIMALS = 2

# Supported chart types, and whether each plots all series or only the first.
IS_MULTI_SERIES_CHART = {
    "line": True,
    "bar_grouped": True,
    "doughnut": False,
    "bar_horizontal": False,
}

_MEAN_KEYWORDS = frozenset({"mean", "avg"})


def union_tables(tables: Sequence[DataFrame]) -> DataFrame:
    """Union the tables by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), tables)


def union_titled_blocks(blocks: Sequence[tuple[str, DataFrame]]) -> DataFrame:
    """Union titled results into one table with leading ``block_no`` and ``title`` columns."""
    return union_tables(
        [
            df.select(
                F.lit(block_no).alias("block_no"), F.lit(title).alias("title"), "*"
            )
            for block_no, (title, df) in enumerate(blocks, start=1)
        ]
    )


def row_to_json(df: DataFrame) -> Column:
    """Serialize each row as a JSON object, with explicit nulls and unescaped non-ASCII text."""
    return F.to_json(
        F.struct(*map(verbatim, df.columns)), {"ignoreNullFields": "false"}
    )


def write_json_lines(df: DataFrame, path: str) -> None:
    """Write a DataFrame to a new directory as UTF-8 JSON Lines."""
    df.select(row_to_json(df)).write.text(path)


def _display_text(value: Column, data_type: DataType) -> Column:
    if isinstance(data_type, FractionalType):
        # Round first so that a small negative value is not displayed as negative zero.
        text = F.format_number(F.bround(value, DISPLAY_DECIMALS), DISPLAY_DECIMALS)
        return F.coalesce(F.when(~F.isnan(value), text), F.lit(MISSING_PLACEHOLDER))
    return F.coalesce(value.cast("string"), F.lit(MISSING_PLACEHOLDER))


def format_cells(df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Return the ``keep`` columns unchanged, then every column formatted as ``<name>_text``.

    Fractional types get thousands separators and two decimals. Missing values become a dash.
    """
    text_cols = [
        _display_text(verbatim(field.name), field.dataType).alias(f"{field.name}_text")
        for field in df.schema
    ]
    return df.select(*keep, *text_cols)


def to_chart_series(
    df: DataFrame,
    chart_type: str,
    *,
    card: Column,
    label: str,
    point_no: str,
    skip: Collection[str] = (),
) -> DataFrame:
    """Unpivot a result into one row per chart point and series.

    The series are the numeric columns not listed in ``skip``. They are selected by data type, so a
    series that starts with a null is still plotted. A horizontal bar chart plots the first column
    with "mean" or "avg" as a word in its name, if there is one.
    """
    if chart_type not in IS_MULTI_SERIES_CHART:
        raise ValueError(
            f"chart must be one of {', '.join(IS_MULTI_SERIES_CHART)}, not {chart_type!r}"
        )
    series = [
        field.name
        for field in df.schema
        if isinstance(field.dataType, NumericType)
        and field.name not in (label, point_no, *skip)
    ]
    if not series:
        raise ValueError("the result has no numeric column to draw")
    if chart_type == "bar_horizontal":
        series.sort(
            key=lambda name: _MEAN_KEYWORDS.isdisjoint(
                re.split(r"[\W_]+", name.lower())
            )
        )
    series_structs = [
        F.struct(
            F.lit(name).alias("series"), verbatim(name).cast("double").alias("value")
        )
        for name in (series if IS_MULTI_SERIES_CHART[chart_type] else series[:1])
    ]
    return df.select(
        F.lit(chart_type).alias("chart"),
        card.alias("card"),
        verbatim(point_no).cast("int").alias("point_no"),
        verbatim(label).cast("string").alias("label"),
        F.inline(F.array(*series_structs)),
    )
