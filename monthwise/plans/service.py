"""Jobs that ingest the survey service's documents and quarantine unreadable ones."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from monthwise.functions.scores import CLASSIFIED_COUNTS, EFFORT_SCALE
from monthwise.metrics.discovery import discover_surveys
from monthwise.sources import service
from monthwise.sources.stored import StoredTable, store, store_all
from monthwise.sources.tables import literal_table


def ingest_catalog(pages: DataFrame, output: str) -> DataFrame:
    """Store the service's listing pages as one ``catalog``, and record the ``unreadable`` pages."""
    catalog = service.survey_catalog(pages)
    unreadable = service.unreadable_pages(pages)
    return store_all(output, catalog=catalog, unreadable=unreadable)["catalog"]


def ingest_questions(definitions: DataFrame, output: str) -> DataFrame:
    """Store the ``questions`` from survey definitions, and record ``unreadable`` definitions."""
    return store_all(
        output,
        questions=service.survey_questions(definitions),
        unreadable=service.unreadable_definitions(definitions),
    )["questions"]


def configure_surveys(
    specs: DataFrame,
    pages: DataFrame,
    definitions: DataFrame,
    awareness_survey: str,
    output: str,
    scale: Mapping[str, Sequence[int]] = EFFORT_SCALE,
) -> DataFrame:
    """Store each configured survey's id and question roles, together with the effort scale."""
    scale_fields = [
        F.lit(list(scale.get(effort_class, ()))).cast("array<int>").alias(name)
        for name, effort_class in CLASSIFIED_COUNTS.items()
    ]
    surveys = discover_surveys(specs, pages, definitions, awareness_survey)
    return store(surveys.withColumn("effort_scale", F.struct(*scale_fields)), output)


def read_effort_scale(spark: SparkSession, output: str) -> Mapping[str, Sequence[int]]:
    """Read the scale stored by :func:`configure_surveys`, or the default if the table is empty."""
    row = StoredTable(spark, output).read().select("effort_scale.*").first()
    if row is None:
        return EFFORT_SCALE
    return {effort_class: row[name] for name, effort_class in CLASSIFIED_COUNTS.items()}


def store_effort_scales(
    spark: SparkSession, scales: Mapping[str, Mapping[str, Sequence[int]]], output: str
) -> DataFrame:
    """Store a per-survey ``effort_scale``, using the same struct as :func:`configure_surveys`."""
    fields = ", ".join(f"{name}: array<int>" for name in CLASSIFIED_COUNTS)
    rows = [
        (
            survey,
            {
                name: list(scale.get(effort_class, ()))
                for name, effort_class in CLASSIFIED_COUNTS.items()
            },
        )
        for survey, scale in scales.items()
    ]
    schema = f"survey string, effort_scale struct<{fields}>"
    return store(literal_table(spark, rows, schema), output)
