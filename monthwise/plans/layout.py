"""Reports with a user-defined layout: custom titles, sections, ordering and charts."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from monthwise.functions.columns import verbatim
from monthwise.operators.ordering import with_rank
from monthwise.operators.presentation import IS_MULTI_SERIES_CHART
from monthwise.period import Period
from monthwise.plans.custom import Metric
from monthwise.plans.publishing import Draft, Reports
from monthwise.runtime.concurrency import parallel_map
from monthwise.sources.tables import Source, literal_table

log = logging.getLogger(__name__)

# Sections in display order. Unlisted sections sort last.
SECTIONS = ("business", "product", "cx")

CARD_LIST = "cards"
_CARD_LIST_SCHEMA = (
    "card_no int, section string, title string, chart string, status string, row_count bigint, "
    "series string, series_sum double, error_text string"
)


@dataclass(frozen=True)
class CardDefinition:
    """One report entry. A metric that returns titled blocks produces one card per block."""

    title: str
    section: str
    metric: Metric
    order: int = 99
    chart: str | None = None

    def __post_init__(self) -> None:
        if self.chart is not None and self.chart not in IS_MULTI_SERIES_CHART:
            raise ValueError(
                f"a chart is one of {', '.join(IS_MULTI_SERIES_CHART)}, not {self.chart!r}"
            )

    @property
    def place(self) -> tuple[int, int, str]:
        """The sort key: section position, then order, then title."""
        return (*SECTIONS, self.section).index(self.section), self.order, self.title


def card_output_name(card_no: int) -> str:
    """Return the output name for a card's rows. Its chart output adds the suffix ``_series``."""
    return f"card_{card_no:03d}"


def select_chart_columns(df: DataFrame, chart: str) -> list[str]:
    """Return the columns to plot, chosen from the schema without reading any data.

    Multi-series charts plot every numeric column except the response count. Other charts plot the
    first numeric column, except that a horizontal bar chart prefers a mean column.
    """
    numeric_columns = [
        field.name for field in df.schema if isinstance(field.dataType, NumericType)
    ]
    if IS_MULTI_SERIES_CHART[chart]:
        return [name for name in numeric_columns if name != "responses"]
    mean_columns = [
        name for name in numeric_columns if chart == "bar_horizontal" and "mean" in name
    ]
    return (mean_columns or numeric_columns)[:1]


def _unpivot_chart_points(
    stored_df: DataFrame, series_columns: Sequence[str]
) -> DataFrame:
    """Unpivot a stored card to one row per point and series, numbering points in write order."""
    series_structs = [
        F.struct(
            F.lit(name).alias("series"), verbatim(name).cast("double").alias("value")
        )
        for name in series_columns
    ]
    file_metadata = stored_df.metadataColumn("_metadata")
    labelled_df = stored_df.select(
        F.struct(file_metadata["file_name"], file_metadata["row_index"]).alias(
            "written"
        ),
        verbatim(stored_df.columns[0]).cast("string").alias("label"),
        F.array(*series_structs).alias("cells"),
    )
    ranked_df = with_rank(labelled_df, [], ["written"])
    return ranked_df.select(
        F.col("rank_no").alias("point_no"), "label", F.inline("cells")
    )


def _write_card(draft: Draft, card_no: int, df: DataFrame, chart: str | None) -> tuple:
    """Write a card and its chart data. Return the row count, series names and sum of the series."""
    stored_df = draft.write(card_output_name(card_no), df)
    if not (series_columns := select_chart_columns(stored_df, chart) if chart else []):
        return stored_df.count(), None, None
    points_df = draft.write(
        f"{card_output_name(card_no)}_series",
        _unpivot_chart_points(stored_df, series_columns),
    )
    return (
        stored_df.count(),
        ",".join(series_columns),
        points_df.agg(F.sum("value")).first()[0],
    )


def publish_cards(
    reports: Reports,
    source: Source,
    period: Period,
    definitions: Sequence[CardDefinition],
) -> DataFrame:
    """Replace a month's report with the defined cards, and return the card list.

    Every metric receives the period. A metric that raises, or a block that fails on write, becomes a
    single error card; the remaining cards are still published. Cards from an earlier version that
    are no longer defined are dropped, and other months are unaffected.
    """
    spark = reports.spark
    draft = reports.draft(period)

    def build_blocks(
        definition: CardDefinition,
    ) -> list[tuple[CardDefinition, str, DataFrame | Exception]]:
        try:
            result = definition.metric(spark, source, period)
            blocks = (
                [(definition.title, result)]
                if isinstance(result, DataFrame)
                else result
            )
            return [(definition, title, df) for title, df in blocks]
        except Exception as error:
            return [(definition, definition.title, error)]

    def publish_card(card: tuple[int, tuple]) -> tuple:
        card_no, (definition, title, df_or_error) = card
        card_metadata = card_no, definition.section, title, definition.chart
        try:
            if isinstance(df_or_error, Exception):
                raise df_or_error
            return (
                *card_metadata,
                "ok",
                *_write_card(draft, card_no, df_or_error, definition.chart),
                None,
            )
        except Exception as error:
            log.exception("%s failed for %s", title, period.key)
            return (
                *card_metadata,
                "error",
                None,
                None,
                None,
                f"{type(error).__name__}: {error}",
            )

    sorted_definitions = sorted(definitions, key=lambda definition: definition.place)
    blocks = [
        block
        for group in parallel_map(spark, build_blocks, sorted_definitions)
        for block in group
    ]
    card_summaries = parallel_map(spark, publish_card, enumerate(blocks, start=1))
    card_list_df = draft.write(
        CARD_LIST, literal_table(spark, card_summaries, _CARD_LIST_SCHEMA).coalesce(1)
    )
    draft.finish()
    reports.refresh_index()
    return card_list_df
